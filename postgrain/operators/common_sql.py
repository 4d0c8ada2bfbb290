"""SQL fragments shared by the DuckDB statements that state what the
operators return.  The statements run over the stored tables registered as
views under their names; they exist to check the Spark operators."""

import re


# An id is valid when its decimal value d is in the signed 64-bit range and
# integral: its last nonzero digit lies at or before the decimal point once the
# exponent is applied, read from the text so no rounding of the cast can blur it.
_NUMBER_RE = r"'^\s*[+-]?(\d*)(?:\.(\d*))?(?:[eE]([+-]?\d+))?\s*$'"
VALID_ID_CONDITION = (r"""({d} = floor({d}) and {d} between -9223372036854775808 and 9223372036854775807
  and case when regexp_full_match(regexp_extract({raw}, N, 1) || regexp_extract({raw}, N, 2), '0*') then 0
      else length(regexp_extract({raw}, N, 2))
        - (length(regexp_extract({raw}, N, 1) || regexp_extract({raw}, N, 2))
           - length(regexp_replace(regexp_extract({raw}, N, 1) || regexp_extract({raw}, N, 2), '0+$', '')))
        - coalesce(try_cast(nullif(regexp_extract({raw}, N, 3), '') as integer), 0) end <= 0)""")
VALID_ID_CONDITION = VALID_ID_CONDITION.replace(" N,", " " + _NUMBER_RE + ",")


def with_id_check(sql: str) -> str:
    """Expands each ``VALID_ID(d, raw)`` marker into the id condition on the
    decimal column ``d`` and the raw text column ``raw``."""
    return re.sub(r"VALID_ID\((\w+), (\w+)\)",
                  lambda m: VALID_ID_CONDITION.format(d=m.group(1), raw=m.group(2)), sql)


# Posts: rows with a valid id (integral, signed 64-bit), id rewritten as digits,
# and the post time read as UTC with its US Eastern wall clock.
POSTS_CTE = with_id_check(r"""
with id_checked as (
  select *, try_cast(id as decimal(38,19)) as id_dec from posts_raw
), posts as (
  select * replace (cast(cast(id_dec as bigint) as varchar) as id),
    case
      when regexp_full_match(created_at, '[A-Za-z]{3} [A-Za-z]{3} \d{1,2} \d{2}:\d{2}:\d{2} [+-]\d{4} \d{4}')
        then try_strptime(substr(created_at, 5), '%b %d %H:%M:%S %z %Y')
      when regexp_full_match(created_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:\d{2})?')
        then try_cast(case when regexp_matches(created_at, '(Z|[+-]\d{2}:\d{2})$') then created_at
                      else created_at || 'Z' end as timestamptz)
    end as ts
  from id_checked
  where VALID_ID(id_dec, id)
), timed as (
  select *, timezone('America/New_York', ts) as ts_local from posts
)
""")

# Hashtag occurrences of posts: one row per non-null tag text.
HASHTAG_OCCURRENCES_CTE = POSTS_CTE + r""", tag_occ as (
  select t.*, '#' || lower(u.tag.text) as hashtag, u.pos as pos
  from timed t, unnest(t.entities.hashtags) with ordinality as u(tag, pos)
  where u.tag.text is not null
)
"""

MONTHS_SQL = "['JAN','FEB','MAR','APR','MAY','JUN','JUL','AUG','SEP','OCT','NOV','DEC']"
