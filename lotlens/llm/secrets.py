"""Secrets in texts, with credentials that come in several parts.

Three kinds are secret on their own: a value assigned to a telling name, a cloud
access key id and a long hexadecimal string. Other parts are weak evidence: a
bare random-looking key, a login name, an endpoint. They are reported only where
the parts that complete them stand nearby: an interval join, within each text, of
identifiers, secrets and endpoints. As the parts are sorted by place, the nearest
part of each role comes from one pass in either direction, not from comparing all
parts. Everything is a Spark SQL expression over one row, so a scan needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotlens.llm.columns import unused_name


class Kind(NamedTuple):
    """``least``: characters that ``group`` of a match needs; ``role``: the part
    of a credential that it is; ``weak``: roles that must all be near."""

    name: str
    pattern: str
    group: int
    least: int
    role: str
    weak: tuple[str, ...] = ()


_JOIN = r"""["']?\x20*[:=]\x20*["']?"""
#: Ordered: spans that start together are listed in this order.
KINDS = (
    Kind("assign", rf"(?i)(password|passwd|secret|token|api_?key){_JOIN}([A-Za-z0-9+/_.=-]+)", 2, 6, "secret"),
    Kind("access", r"AKIA[A-Z0-9]+", 0, 20, "id"),
    Kind("hex", r"[0-9a-f]{24,}", 0, 24, "secret"),
    # 40 characters of mixed case with a digit: the shape of a cloud secret key.
    Kind("key", r"(?<![A-Za-z0-9/+=])(?=[A-Z/+]*[a-z0-9])(?=[a-z0-9/+]*[A-Z])(?=[A-Za-z/+]*[0-9])[A-Za-z0-9/+]{40}(?![A-Za-z0-9/+=])", 0, 40, "secret", ("id",)),
    Kind("login", rf"(?i)\b(user(?:name)?|login|account|client_?id){_JOIN}([A-Za-z0-9@_.+-]+)", 2, 3, "id", ("secret",)),
    Kind("endpoint", r"\b(?:https?|ftp|jdbc:[a-z]+|postgres|mysql|mongodb|redis|amqp)://[A-Za-z0-9_.:-]+", 0, 10, "endpoint", ("secret", "id")),
)
BASE = tuple(k.name for k in KINDS if not k.weak)
#: Roles that can complete a weak part.
ROLES = ("secret", "id")
#: Characters between parts of one credential.
SCOPE = 200
#: Items of a list that is appended to one by one. Every append copies the list, so long
#: ones are put together from chunks.
CHUNK = 256


def _bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is worked out once."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _states(items: Column, kind: str, start: Column, step: Callable[[Column, Column], Column]) -> Column:
    """From left to right, the state after each item: what ``step`` makes of the state
    before it and the item."""

    def chunk(items: Column, done: Column, n: Column) -> Column:
        before = F.array(F.element_at(F.element_at(done, -1), -1))
        states = F.aggregate(
            F.slice(items, n * CHUNK + 1, CHUNK), before, lambda a, x: F.concat(a, F.array(step(F.element_at(a, -1), x))), lambda a: F.slice(a, 2, F.size(a))
        )
        return F.concat(done, F.array(states))

    def every(items: Column) -> Column:
        chunks = F.sequence(F.lit(0), F.floor((F.size(items) - 1) / CHUNK).cast("int"))
        first = F.array(F.array(start)).cast(f"array<array<{kind}>>")
        return F.aggregate(chunks, first, lambda done, n: chunk(items, done, n), lambda done: F.flatten(F.slice(done, 2, F.size(done))))

    return _bound(items, lambda x: F.when(F.size(x) > 0, every(x)).otherwise(F.array().cast(f"array<{kind}>")))


def _found(text: Column, order: int, kind: Kind) -> Column:
    """The matches of ``kind`` from left to right, as structs with their place in
    characters, from the pieces between the matches."""
    pattern = F.lit(kind.pattern)
    pieces = F.transform(F.split(text, kind.pattern, -1), lambda x: F.length(x))
    matches = F.regexp_extract_all(text, pattern, F.lit(0))
    lengths = F.transform(matches, lambda x: F.length(x))
    inner = F.transform(F.regexp_extract_all(text, pattern, F.lit(kind.group)), lambda x: F.length(x)) if kind.group else lengths

    def place(last: Column, x: Column) -> Column:
        start = last["end"] + x["gap"]
        # Behind the last match there is a piece, but no match.
        return F.struct(start.alias("start"), (start + F.coalesce(x["size"], F.lit(0))).alias("end"), F.coalesce(x["inner"], F.lit(-1)).alias("inner"))

    nowhere = F.struct(F.lit(0).alias("start"), F.lit(0).alias("end"), F.lit(0).alias("inner"))
    zipped = F.arrays_zip(pieces.alias("gap"), lengths.alias("size"), inner.alias("inner"))
    places = F.filter(_states(zipped, "struct<start:int,end:int,inner:int>", nowhere, place), lambda p: p["inner"] >= kind.least)
    spans = F.transform(places, lambda p: F.struct(p["start"].alias("start"), F.lit(order).alias("kind"), p["end"].alias("end")))
    return F.when(text.rlike(kind.pattern), spans).otherwise(F.array().cast("array<struct<start:int,kind:int,end:int>>"))


def _furthest(parts: Column, edge: str, best: Callable[..., Column], none: int) -> Column:
    """For each part and role, the best ``edge`` among that role's parts up to it."""
    nothing = F.struct(*[F.lit(none).alias(role) for role in ROLES])
    kinds = {role: [n for n, k in enumerate(KINDS) if k.role == role] for role in ROLES}

    def step(last: Column, part: Column) -> Column:
        return F.struct(*[F.when(part["kind"].isin(kinds[r]), best(last[r], part[edge])).otherwise(last[r]).alias(r) for r in ROLES])

    return _states(parts, f"struct<{','.join(f'{r}:int' for r in ROLES)}>", nothing, step)


def _complete(parts: Column) -> Column:
    """``parts``, sorted by start, without weak ones that lack a part within ``SCOPE``."""
    before = _furthest(parts, "end", F.greatest, -SCOPE - 1)
    after = F.reverse(_furthest(F.reverse(parts), "start", F.least, (1 << 31) - 1))

    def keep(x: Column) -> Column:
        part = x["part"]
        kept = part["kind"].isin([n for n, k in enumerate(KINDS) if not k.weak])
        for n, kind in enumerate(KINDS):
            if kind.weak:
                complete = part["kind"] == n
                for role in kind.weak:
                    complete = complete & ((x["before"][role] >= part["start"] - SCOPE) | (x["after"][role] <= part["end"] + SCOPE))
                kept = kept | complete
        return kept

    placed = F.arrays_zip(parts.alias("part"), before.alias("before"), after.alias("after"))
    return F.transform(F.filter(placed, keep), lambda x: x["part"])


def with_secrets(docs: DataFrame, text_col: str = "text", out_col: str = "secrets") -> DataFrame:
    """``docs`` with the array ``out_col`` of the text's secrets: ``kind``, ``start``
    and ``end`` (exclusive) in characters, sorted by start, then kind. Matches of a
    kind never overlap; kinds may. A NULL or empty text has none. All columns and
    rows stay; a column named ``out_col`` is replaced.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    parts = docs.withColumn(out_col, F.array_sort(F.concat(*[_found(text, n, k) for n, k in enumerate(KINDS)])))
    every = F.col(out_col)
    weak = [n for n, k in enumerate(KINDS) if k.weak]
    kept = F.when(F.exists(every, lambda p: p["kind"].isin(weak)), _complete(every)).otherwise(every)
    names = F.array(*[F.lit(k.name) for k in KINDS])

    def named(part: Column) -> Column:
        return F.struct(F.element_at(names, part["kind"] + 1).alias("kind"), part["start"].alias("start"), part["end"].alias("end"))

    return parts.withColumn(out_col, F.transform(kept, named))


def redacted(docs: DataFrame, text_col: str = "text", mark: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in the text replaced by ``mark``; overlapping
    secrets by one. Other rows and columns stay as they are, whatever their names."""
    name, text = unused_name(docs, "secrets"), F.col(text_col)

    def cut(spans: Column) -> Column:
        """The text with marks, a chunk of secrets at a time: finding a place in a text
        takes as long as the text before it."""

        def from_to(low: Column, high: Column, source: Column = text) -> Column:
            return F.substring(source, low + 1, high - low)

        def before(n: Column) -> Column:
            return F.coalesce(F.get(spans, n - 1)["reach"], F.lit(0))

        def chunk(n: Column) -> Column:
            own = F.slice(spans, n * CHUNK + 1, CHUNK)
            start = before(n * CHUNK)

            def marked(part: Column) -> Column:
                return F.transform(
                    own,
                    lambda x, k: F.when(x["start"] >= before(n * CHUNK + k), F.concat(from_to(before(n * CHUNK + k) - start, x["start"] - start, part), F.lit(mark)))
                    .otherwise(""),
                )

            return F.array_join(_bound(from_to(start, F.element_at(own, -1)["reach"]), marked), "")

        chunks = F.sequence(F.lit(0), F.floor((F.size(spans) - 1) / CHUNK).cast("int"))
        return F.concat(F.array_join(F.transform(chunks, chunk), ""), from_to(F.element_at(spans, -1)["reach"], F.length(text)))

    def reach(last: Column, x: Column) -> Column:
        return F.struct(x["start"].alias("start"), F.greatest(last["reach"], x["end"]).alias("reach"))

    spans = _states(F.col(name), "struct<start:int,reach:int>", F.struct(F.lit(0).alias("start"), F.lit(0).alias("reach")), reach)
    scanned = with_secrets(docs, text_col, name)
    return scanned.withColumn(text_col, F.when(F.size(name) > 0, _bound(spans, cut)).otherwise(text)).select(*docs.columns)


def _of_kinds(secrets: Column, *kinds: str) -> Column:
    return F.filter(secrets, lambda s: s["kind"].isin(*kinds))


def secret_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, the number of secrets of each kind that
    stands alone, a SHA-256 of their places and ``spans``, all secrets' places, as
    ``kind:start:end`` joined by commas."""
    found = with_secrets(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), "text", "secrets").select("id", "secrets")
    every = F.col("secrets")

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select(
        F.col("id").alias(id_col),
        *[F.size(_of_kinds(every, k)).cast("long").alias(f"n_{k}") for k in BASE],
        F.sha2(written(_of_kinds(every, *BASE)), 256).alias("base_sha256"),
        written(every).alias("spans"),
    )
