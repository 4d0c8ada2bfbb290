"""Status links in harvested result pages.

A status link is the ``href`` value, as written, of an anchor element that
contains ``/status/``.  The post id is the text after the last ``status/`` up
to the next ``/`` or the end, so a query string stays on the id
(``/u/status/12?s=20`` gives ``12?s=20``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Anchor tags; a quoted value may hold ">".
_ANCHOR = r"""(?i)<a(?=\s)(?:[^>"']++|"[^"]*+"|'[^']*+')*+>"""
# The href value of an anchor tag, after any other attributes: in double, single or no quotes.
_HREF = (r"""(?i)^<a(?:\s++(?!href\s*=)[^\s=>]++(?:\s*+=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>"']++))?+)*+"""
         r"""\s++href\s*+=\s*+(?:"([^"]*)"|'([^']*)'|([^\s>"']+))""")
STATUS_MARK = "/status/"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def anchor_hrefs(html: str | Column) -> Column:
    """The href values of a page's anchors, in page order; an anchor without one gives an empty string."""
    tags = F.regexp_extract_all(_col(html), F.lit(_ANCHOR), 0)
    return F.transform(tags, lambda tag: F.concat(*[F.regexp_extract(tag, _HREF, i) for i in (1, 2, 3)]))


def status_hrefs(html: str | Column) -> Column:
    """The href values that contain ``/status/``; null html gives null."""
    return F.filter(anchor_hrefs(html), lambda href: href.contains(STATUS_MARK))


def status_id(href: str | Column) -> Column:
    """The id of a status link: after the last ``status/``, up to the next ``/``."""
    return F.substring_index(F.substring_index(_col(href), "status/", -1), "/", 1)


def status_ids(html: str | Column) -> Column:
    """Ids of the page's status links, repeats kept, empty ids dropped."""
    return F.filter(F.transform(status_hrefs(html), status_id), lambda i: i != "")
