"""Status links, id logs and the scroll replay, against literal Python loops."""

import datetime as dt
import re

from postgrain.operators import collection as CO
from postgrain.schema import ID_LOG, SEARCH_PAGES

D = dt.date
T0 = dt.datetime(2024, 1, 1)


def _page(page_id, search_id, day, scroll, hrefs, minute=None, html=True):
    body = "".join(f'<a href="{h}" class="x">t</a> ' for h in hrefs)
    fetched = T0 + dt.timedelta(minutes=page_id if minute is None else minute)
    return (page_id, search_id, day, scroll, f"https://x/{page_id}", f"<html>{body}</html>" if html else None,
            fetched)


def test_extract_status_ids(spark):
    pages = spark.createDataFrame([_page(1, 1, D(2024, 1, 1), 0, [
        "/u/status/12", "/u/status/12/photo/1", "/u/status/12?s=20", "/u", "/u/status", "/i/web/status/77",
        "/u/status/"])], SEARCH_PAGES)
    got = [r["id"] for r in CO.extract_status_ids(pages).collect()]
    assert got == ["12", "12", "12?s=20", "77"]


def _replay(pages):
    """The scroll loop, literally: one run per scroll-0 page."""
    by_day = {}
    for p in sorted(pages, key=lambda p: (p[1], p[2], p[6], p[0])):
        by_day.setdefault((p[1], p[2]), []).append(p)
    out = {}
    link = re.compile(r'<a\s[^>]*?href="([^"]*)"', re.S | re.I)
    for (sid, day), ps in by_day.items():
        runs, cur = [], None
        for p in ps:
            if p[3] == 0:
                cur = [p]
                runs.append(cur)
            elif cur is not None:
                cur.append(p)
        for run in runs:
            kept, read = set(), 0
            for i, p in enumerate(run):
                read += 1
                ids = set()
                for h in link.findall(p[5] or ""):
                    if "/status/" in h:
                        pid = h.split("status/")[-1].split("/")[0]
                        if pid:
                            ids.add(pid)
                if i == 0:
                    kept |= ids
                    if not ids:
                        break
                elif ids - kept:
                    kept |= ids
                else:
                    break
            out[run[0][0]] = (sid, day, sorted(kept), read)
    return out


def test_scroll_until_no_new_ids_hand_made(spark):
    d = D(2024, 1, 1)
    rows = [
        _page(1, 1, d, 1, ["/a/status/9"]),                 # before the first scroll-0 page: ignored
        _page(2, 1, d, 0, ["/a/status/1", "/a/status/2"]),
        _page(3, 1, d, 1, ["/a/status/2", "/a/status/3"]),
        _page(4, 1, d, 2, ["/a/status/3"]),                  # adds nothing: stops here
        _page(5, 1, d, 3, ["/a/status/4"]),
        _page(6, 1, d, 0, [], html=False),                   # failed first load: stops at once
        _page(7, 1, d, 1, ["/a/status/5"]),
        _page(8, 2, d, 0, ["/a/status/1"]),
        _page(9, 2, d, 1, ["/a/status/6"]),                  # never stops
    ]
    got = {r["run_page_id"]: (r["search_id"], r["day"], r["ids"], r["pages_read"])
           for r in CO.scroll_until_no_new_ids(spark.createDataFrame(rows, SEARCH_PAGES)).collect()}
    assert got == {2: (1, d, ["1", "2", "3"], 3), 6: (1, d, [], 1), 8: (2, d, ["1", "6"], 2)}
    assert got == _replay(rows)


def test_scroll_until_no_new_ids_stored_pages(spark, data_dir):
    pages = spark.read.parquet(f"{data_dir}/sf0.01/search_pages.parquet")
    got = {r["run_page_id"]: (r["search_id"], r["day"], r["ids"], r["pages_read"])
           for r in CO.scroll_until_no_new_ids(pages).collect()}
    assert got == _replay([tuple(r) for r in pages.collect()])


def test_id_log_operators(spark):
    log = spark.createDataFrame([
        (1, D(2024, 1, 1), ["1", "2", "2"], dt.datetime(2022, 1, 1)),
        (1, D(2024, 1, 1), None, dt.datetime(2022, 8, 1)),
        (1, D(2024, 1, 2), [], dt.datetime(2022, 8, 1)),
        (1, D(2024, 1, 3), ["2", "3", None, "3?s=20"], dt.datetime(2022, 8, 1)),
    ], ID_LOG)
    assert sorted(r["id"] for r in CO.distinct_ids(log).collect()) == ["1", "2", "3", "3?s=20"]
    assert sorted(r["id"] for r in CO.new_ids(log).collect()) == ["3", "3?s=20"]
