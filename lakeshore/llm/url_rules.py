"""Allow and block rules for URLs, looked up in cascades of Bloom filters.

A rule is a host and the start of a path. A URL meets a rule if one of its
keys, a trailing part of its host with a start of its path, is listed. The
first filter of a cascade holds the listed keys. The next holds the keys of
the corpus that the first takes for listed, the one after it the listed keys
that the second takes for those, and so on until no key is mistaken. Every
key of the corpus was seen when the cascade was built, so the answers are exact, and
looking up a URL needs no join.
"""

from __future__ import annotations

from functools import reduce
from math import ceil, log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
HASHES = 4


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-cased host and path of a URL; both empty for a null URL or one without ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, parts, i), F.lit("")) for i in (1, 2))
    return F.translate(host, UPPER, LOWER), path


class Filter:
    """A Bloom filter whose bits are a binary constant of the query."""

    def __init__(self, keys: DataFrame, level: int, others: int):
        """``keys`` has the column ``key``. At most about as many of ``others`` keys as it holds are mistaken."""
        n = keys.count()
        self.level = level
        self.bits = 64 * ceil(max(1, n) * HASHES / -log(1 - min(0.5, max(1, n) / max(1, others)) ** (1 / HASHES)) / 64)
        places = keys.select(F.explode(F.array(*self.places())).alias("bit")).selectExpr("bit div 8 byte", "shiftleft(1, cast(bit % 8 as int)) value")
        rows = places.groupBy("byte").agg(F.bit_or("value").alias("value")).collect()  # as many as the filter has bytes
        data = bytearray(self.bits // 8)
        for r in rows:
            data[r["byte"]] = r["value"]
        self.data = F.lit(bytes(data))

    def places(self, key: str | Column = "key") -> list[Column]:
        return [F.pmod(F.xxhash64(key, F.lit(self.level), F.lit(i)), F.lit(self.bits)) for i in range(HASHES)]

    def holds(self, key: str | Column = "key") -> Column:
        """True for every key of the filter, and for few others."""

        def bit(place: Column) -> Column:
            byte = F.conv(F.hex(F.substring(self.data, (place / 8).cast("int") + 1, 1)), 16, 10).cast("int")
            return byte.bitwiseAND(F.element_at(F.array(*(F.lit(1 << i) for i in range(8))), (place % 8).cast("int") + 1)) != 0

        return reduce(lambda a, b: a & b, map(bit, self.places(key)))


class Cascade:
    """Exact membership in ``listed`` for all keys of ``listed`` and ``universe`` (each a column ``key``)."""

    def __init__(self, listed: DataFrame, universe: DataFrame):
        inside, outside = listed.distinct(), universe.join(listed, "key", "left_anti").distinct()
        self.filters: list[Filter] = []
        while True:
            self.filters.append(level := Filter(inside, len(self.filters), outside.count()))
            mistaken = stored(outside.where(level.holds()), "url_rules")
            if mistaken.isEmpty():
                return
            inside, outside = mistaken, inside

    def has(self, key: Column) -> Column:
        """Whether ``key`` is listed: the first filter without it tells."""
        answer = F.lit(len(self.filters) % 2 == 1)
        for i, level in reversed([*enumerate(self.filters)]):
            answer = F.when(level.holds(key), answer).otherwise(F.lit(i % 2 == 1))
        return answer


def judge(pages: DataFrame, rules: list[tuple[str, str, str]], default: str = "allow") -> DataFrame:
    """``pages`` with host, path, rule and verdict for each ``url``.

    ``rules`` are (verdict, host, path) with verdict ``allow`` or ``block``. A
    rule fits its host and all hosts under it, if the URL's path starts with
    the rule's; the longest rule wins, of equally long ones that of the longer host. Without
    any, rule is null and verdict the ``default``. Columns of ``pages`` with the names of
    new ones are replaced.
    """
    spark = pages.sparkSession
    host, path = host_and_path(F.col("url"))
    pages = pages.withColumns({"host": host, "path": path})
    if not rules:
        return pages.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(default)})
    # Only host parts of as many labels, and path starts of as many characters, as some rule has can be listed.
    shapes = sorted({(h.count(".") + 1, len(p)) for _, h, p in rules}, reverse=True)
    keys = F.array(*(F.concat(F.substring_index("host", ".", -labels), F.substring("path", 1, size)) for labels, size in shapes))
    universe = stored(pages.select("host", "path").select(F.explode(keys).alias("key")).distinct(), "url_keys")
    cascades = {}
    for verdict in ("allow", "block"):
        listed = spark.createDataFrame([(h + p,) for v, h, p in rules if v == verdict], "key string")
        cascades[verdict] = Cascade(listed, universe)
    # Longest first; of equally long keys the one with the longer host.
    ranked = F.array_sort(F.transform(F.array_distinct(keys), lambda k: F.struct((-F.length(k)).alias("size"), (-F.instr(k, "/")).alias("host"), k.alias("key"))))
    known = F.filter(ranked, lambda k: cascades["allow"].has(k["key"]) | cascades["block"].has(k["key"]))
    pages = pages.withColumn("rule", F.get(known, F.lit(0))["key"])
    verdict = F.when(F.col("rule").isNull(), default).when(cascades["block"].has(F.col("rule")), "block").otherwise("allow")
    return pages.withColumn("verdict", verdict)
