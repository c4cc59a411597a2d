"""Secret scans that use who else holds a string, in DataFrame functions only.

Patterns find candidates. Each candidate's hash is counted over the whole corpus by the
repositories and owners that hold it: a string that several owners have is an example
copied around, one that stays with its owner looks like a live credential. Known
formats are always reported; strings of no known format only if they look live.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from helioflow.llm.columns import unused_name
from helioflow.session import checkpoint_root


class Format(NamedTuple):
    kind: str
    pattern: str
    #: Group that holds the secret, and the least characters it must have.
    group: int
    least: int
    #: Texts without any of these strings, or else without this pattern, hold no match.
    needs: tuple[str, ...] = ()
    quick: str = ""
    #: What the secret itself must contain.
    mixes: tuple[str, ...] = ()


KNOWN = [
    Format("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12, needs=(":", "=")),
    Format("access", r"AKIA[A-Z0-9]+", 0, 18, needs=("AKIA",)),
    Format("hex", r"[0-9a-f]+", 0, 16, quick=r"(?<![0-9a-f])[0-9a-f]{16}"),
]
#: Strings of no known format: long runs that mix lower case, upper case and digits.
OPAQUE = Format("opaque", r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{24,}", 0, 24, quick=r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{24}", mixes=("[a-z]", "[A-Z]", "[0-9]"))
#: From so many owners on, a string counts as a copied example.
COPIED = 3

#: Matches and spans of a text that are gathered at once.
PORTION = 500
#: Characters in the pieces that a text is cut into to find places in it.
PIECE = 2000

_SPAN = "struct<start:int,rank:int,end:int,kind:string,hash:bigint>"


def _spans(text: Column, rank: int, form: Format) -> Column:
    """Leftmost non-overlapping matches whose secret is long enough; positions in code points."""
    kind, pattern, group = form.kind, form.pattern, form.group
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    secret = whole if group == 0 else F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    # What lies between the matches gives their places.
    gaps = F.transform(F.split(text, pattern, -1), lambda gap: F.length(gap))
    matches = F.arrays_zip(gaps.alias("gap"), F.transform(whole, lambda m: F.length(m)).alias("size"), secret.alias("secret"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{_SPAN}>").alias("spans"))

    def add(done: Column, match: Column) -> Column:
        begin = done["at"] + match["gap"]
        end = begin + F.coalesce(match["size"], F.lit(0))
        span = F.struct(begin.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind).alias("kind"), F.xxhash64(match["secret"]).alias("hash"))
        valid = reduce(lambda a, b: a & match["secret"].rlike(b), form.mixes, F.length(match["secret"]) >= form.least)
        kept = F.when(valid, F.concat(done["spans"], F.array(span))).otherwise(done["spans"])
        return F.struct(end.alias("at"), kept.alias("spans"))

    def join(done: Column, part: Column) -> Column:
        placed = F.transform(part["spans"], lambda s: s.withField("start", s["start"] + done["at"]).withField("end", s["end"] + done["at"]))
        return F.struct((done["at"] + part["at"]).alias("at"), F.concat(done["spans"], placed).alias("spans"))

    parts = _bound(matches, lambda m: F.transform(_in_portions(m), lambda part: F.aggregate(part, start, add)))
    return F.aggregate(parts, start, join, lambda done: done["spans"])


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is named."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _in_portions(items: Column) -> Column:
    """An array in slices: adding to a list copies it, which takes ever longer on long ones."""
    last = F.greatest(F.lit(0), F.floor((F.size(items) - 1) / PORTION).cast("int"))
    return F.transform(F.sequence(F.lit(0), last), lambda n: F.slice(items, n * PORTION + 1, F.lit(PORTION)))


def _may_match(text: Column, form: Format) -> Column:
    if form.needs:
        return reduce(lambda a, b: a | b, [F.contains(text, F.lit(part)) for part in form.needs]) & text.rlike(form.pattern)
    return text.rlike(form.quick)


def candidates(text: Column | str) -> Column:
    """All candidate spans of a text, ordered by start, then kind. NULL texts have none."""
    column = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    none = F.array().cast(f"array<{_SPAN}>")
    found = [
        F.when(_may_match(column, form), _spans(column, rank, form)).otherwise(none)
        for rank, form in enumerate([*KNOWN, OPAQUE])
    ]
    return F.sort_array(F.concat(*found))


def ownership(found: DataFrame) -> DataFrame:
    """``hash, owners, repositories``: how many distinct ones hold each candidate.

    ``found`` has one row per occurrence: ``hash, owner, repository``. Repeats are reduced
    before each shuffle, so a string that is everywhere costs one row per task.
    """
    pairs = found.select("hash", "owner", "repository").distinct()
    repositories = pairs.groupBy("hash", "owner").agg(F.count("*").alias("repositories"))
    return repositories.groupBy("hash").agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories"))


def with_secrets(
    docs: DataFrame, text: str = "text", owner: str = "source", repository: str = "source", copied: int = COPIED, to: str = "secrets"
) -> DataFrame:
    """Add column ``to``: spans ``start, rank, end, kind, live`` of each text.

    Positions are code points, ends exclusive; spans are ordered by start, then kind, and
    spans of different kinds may overlap. ``live`` is false if at least ``copied`` owners hold
    the string. Strings of no known format are listed only if live. A NULL owner or
    repository counts as one of its own. NULL and empty texts have no spans.
    """
    checkpoint_root(docs.sparkSession)
    text_hash = F.xxhash64(F.coalesce(F.col(text), F.lit("")))
    scanned = docs.select(text_hash.alias("text_hash"), F.col(owner).alias("owner"), F.col(repository).alias("repository"), candidates(text).alias("found"))
    # Only texts with candidates go on, as spans; they are few and short.
    scanned = scanned.filter(F.size("found") > 0).checkpoint()
    held = scanned.select("owner", "repository", F.explode("found.hash").alias("hash"))
    copies = ownership(held).filter(F.col("owners") >= copied).select("hash", F.lit(True).alias("copied"))
    spans = scanned.dropDuplicates(["text_hash"]).select("text_hash", F.explode("found").alias("span"))
    judged = spans.withColumn("hash", F.col("span.hash")).join(copies, "hash", "left").withColumn("live", F.col("copied").isNull())
    judged = judged.filter(F.col("live") | (F.col("span.rank") < len(KNOWN)))
    listed = F.struct(*[F.col(f"span.{c}").alias(c) for c in ("start", "rank", "end", "kind")], "live")
    key, value = unused_name(docs, "text_hash"), unused_name(docs, "found")
    secrets = judged.groupBy(F.col("text_hash").alias(key)).agg(F.sort_array(F.collect_list(listed)).alias(value))
    none = F.array().cast("array<struct<start:int,rank:int,end:int,kind:string,live:boolean>>")
    found = docs.withColumn(key, text_hash).join(secrets, key, "left")
    return found.withColumn(to, F.coalesce(value, none)).drop(key, value)


def listing(spans: Column | str) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _between(pieces: Column, start: Column, end: Column) -> Column:
    """Characters ``start`` to ``end`` - 1 of a text that was cut into pieces."""
    first, last = (F.floor(at / PIECE).cast("int") for at in (start, end))
    near = F.concat(F.get(pieces, first), F.coalesce(F.get(pieces, first + 1), F.lit("")))
    far = F.array_join(F.slice(pieces, first + 1, last - first + 1), "")
    whole = F.coalesce(F.when(last <= first + 1, near).otherwise(far), F.lit(""))
    return F.substring(whole, start - first * PIECE + 1, end - start)


def _masked(text: Column, spans: Column, mask: str) -> Column:
    """``text`` with spans, ordered by start, replaced by ``mask``; overlapping ones by one."""
    none = F.array().cast("array<struct<start:int,end:int>>")

    def merge(done: Column, more: Column) -> Column:
        last = F.get(done, F.size(done) - 1)
        over = F.filter(more, lambda s: s["start"] < last["end"])
        end = F.greatest(last["end"], F.array_max(F.transform(over, lambda s: s["end"])))
        longer = F.array(F.struct(last["start"].alias("start"), end.alias("end")))
        joined = F.concat(F.slice(done, F.lit(1), F.size(done) - 1), longer, F.filter(more, lambda s: s["start"] >= last["end"]))
        return F.when(F.size(over) == 0, F.concat(done, more)).otherwise(joined)

    def merged_portions(places: Column) -> Column:
        each = F.transform(_in_portions(places), lambda part: F.aggregate(part, none, lambda done, s: merge(done, F.array(s))))
        return F.aggregate(each, none, merge)

    def cut(pieces: Column, merged: Column) -> Column:
        begin = F.concat(F.array(F.lit(0)), merged["end"])
        end = F.concat(merged["start"], F.array(F.length(text)))
        return F.array_join(F.transform(F.arrays_zip(begin.alias("begin"), end.alias("end")), lambda gap: _between(pieces, gap["begin"], gap["end"])), mask)

    whole = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{PIECE}}}"), F.lit(0))
    places = F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end")))
    merged = _bound(places, merged_portions)
    return _bound(whole, lambda pieces: _bound(merged, lambda m: cut(pieces, m)))


def redacted(docs: DataFrame, text: str = "text", owner: str = "source", repository: str = "source", mask: str = "[secret]") -> DataFrame:
    """``docs`` with every live secret replaced by ``mask``; overlapping ones by one mask.

    Strings that many owners hold are examples, and stay.
    """
    name = unused_name(docs, "secrets")
    found = with_secrets(docs, text, owner, repository, to=name)
    live = F.filter(name, lambda s: s["live"])
    return found.withColumn(text, F.when(F.size(live) > 0, _masked(F.col(text), live, mask)).otherwise(F.col(text))).select(*docs.columns)
