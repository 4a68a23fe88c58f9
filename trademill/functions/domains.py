"""Host and registrable domain of URLs.

The host is the URL authority without user info and port, lower-cased. The registrable domain
is the longest public suffix the host ends with, plus one more label; it falls back to the host
for IP addresses, hosts that match no suffix, and hosts that are themselves a suffix.

The suffix list is a DataFrame. A suffix of ``j`` labels can only match the last ``j`` labels
of a host, so the lookup is one hash join per suffix length (public suffixes have at most a
handful of labels). The list is small next to the rows being enriched, so Spark broadcasts it by
its own estimate and never shuffles them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_HOST = r"^[A-Za-z][A-Za-z0-9+.\-]*://(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:]*)"
_IPV4 = r"^\d{1,3}(\.\d{1,3}){3}$"


def url_host(url: Column) -> Column:
    """Lower-cased host of an absolute URL; NULL when there is none."""
    return F.nullif(F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), _HOST, 1)), F.lit(""))


def _is_ip(host: Column) -> Column:
    return host.rlike(_IPV4) | host.startswith("[")


def _last_labels(host: Column, j: int) -> Column:
    labels = F.split(host, r"\.")
    return F.when(F.size(labels) >= j, F.array_join(F.slice(labels, -j, j), "."))


def add_domain(df: DataFrame, host_col: str, suffixes: DataFrame, domain_out: str) -> DataFrame:
    """Add the registrable domain of an already computed host column."""
    sfx = suffixes.select(F.lower(F.trim("suffix")).alias("suffix")).where(F.col("suffix") != "").distinct()
    sfx = sfx.withColumn("n_labels", F.size(F.split("suffix", r"\.")))
    # How many labels the list's suffixes have: one, two, three or so.
    lengths = sorted(r.n_labels for r in sfx.select("n_labels").distinct().collect())
    host = F.col(host_col)
    n_host = F.size(F.split(host, r"\."))
    out = df
    for j in lengths:
        side = sfx.where(F.col("n_labels") == j).select(F.col("suffix").alias(f"__sfx{j}"))
        out = out.withColumn(f"__cand{j}", F.when(~_is_ip(host), _last_labels(host, j)))
        out = out.join(side, out[f"__cand{j}"] == side[f"__sfx{j}"], "left")
    # The longest matching suffix decides: one more label than it, or the host itself.
    domain = host
    for j in lengths:
        longer = F.when(n_host > j, _last_labels(host, j + 1)).otherwise(host)
        domain = F.when(F.col(f"__sfx{j}").isNotNull(), longer).otherwise(domain)
    drop = [c for j in lengths for c in (f"__cand{j}", f"__sfx{j}")]
    return out.withColumn(domain_out, domain).drop(*drop)


def enrich_domains(
    df: DataFrame, url_col: str, suffixes: DataFrame, host_out: str = "host", domain_out: str = "domain"
) -> DataFrame:
    """Add host and registrable domain columns for a URL column."""
    return add_domain(df.withColumn(host_out, url_host(F.col(url_col))), host_out, suffixes, domain_out)


# Reference SQL (DuckDB): host and registrable domain of every distinct URL of the event log and
# the captures. ``{urls}`` is replaced by a relation with a ``url`` column.
HOST_SQL = (
    r"nullif(lower(regexp_extract(coalesce({u}, ''), "
    r"'^[A-Za-z][A-Za-z0-9+.\-]*://(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:]*)', 1)), '')"
)

DOMAINS_SQL = r"""
WITH u AS (SELECT DISTINCT url FROM ({urls}) WHERE url IS NOT NULL),
h AS (SELECT url, {host} AS host FROM u),
parts AS (SELECT DISTINCT host, string_split(host, '.') AS p FROM h
          WHERE host IS NOT NULL AND NOT regexp_matches(host, '^\d{{1,3}}(\.\d{{1,3}}){{3}}$') AND NOT starts_with(host, '[')),
cand AS (SELECT host, p, j, array_to_string(list_slice(p, len(p) - j + 1, len(p)), '.') AS s
         FROM parts, range(1, 64) AS r(j) WHERE j <= len(p)),
sfx AS (SELECT DISTINCT lower(trim(suffix)) AS s FROM domain_suffixes WHERE trim(suffix) <> ''),
best AS (SELECT host, any_value(p) AS p, max(j) AS j FROM cand JOIN sfx USING (s) GROUP BY host)
SELECT h.url, h.host,
  CASE WHEN b.j IS NULL THEN h.host
       WHEN b.j >= len(b.p) THEN h.host
       ELSE array_to_string(list_slice(b.p, len(b.p) - b.j, len(b.p)), '.') END AS domain
FROM h LEFT JOIN best b ON b.host = h.host
"""


def domains_sql(urls: str) -> str:
    """The reference statement over a relation ``urls`` with a ``url`` column."""
    return DOMAINS_SQL.format(urls=urls, host=HOST_SQL.format(u="url"))
