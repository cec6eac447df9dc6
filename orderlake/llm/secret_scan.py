"""Credentials in texts, looked for once in every content and with every version of a rule.

Texts are addressed by their SHA-256, so copies and unchanged versions of a file are one
content. A stored ledger has, for each content, the rule versions that were tried and the
places they found, never the secrets themselves. A scan takes the contents for which the
ledger lacks a rule version, tries only what is missing, adds the outcome to the ledger and
joins the ledger to all rows that hold the content. A run that stopped loses at most the
contents it had not yet added.

Everything is done by Spark's own functions on columns.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.sources.storage import reliable_checkpoint, stored_table

_SALTS = 64


@dataclass(frozen=True)
class Rule:
    """A pattern, of which ``least`` characters must be in its group ``value``.

    ``hint`` is a quick test that every text with a match passes. Raise ``version``
    with any change to the rule, so that contents seen before are scanned again.
    """

    kind: str
    pattern: str
    hint: str
    value: int = 0
    least: int = 1
    version: int = 1

    @property
    def key(self) -> str:
        return f"{self.kind}/{self.version}"


_NAMES = r"(?i:password|passwd|secret|token|api_?key)"
# Kinds in the order in which places at one position are listed.
RULES = (
    Rule("assign", rf"""({_NAMES})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", rf"""{_NAMES}["']?\x20*[:=]""", 2, 12),
    Rule("access", r"AKIA[A-Z0-9]{14,}", "AKIA"),
    Rule("hex", r"[0-9a-f]{16,}", "[0-9a-f]{16}"),
    Rule("private_key", r"-----BEGIN (?:[A-Z0-9]+ )*PRIVATE KEY(?: BLOCK)?-----", "-----BEGIN "),
    Rule("github", r"\b(?:gh[pousr]_[A-Za-z0-9]{36,}|github_pat_[A-Za-z0-9_]{22,})", "gh[pousr]_|github_pat_"),
    Rule("slack", r"\bxox[abeoprs]-[A-Za-z0-9-]{10,}", "xox[abeoprs]-"),
    Rule("google", r"\bAIza[A-Za-z0-9_-]{35}", "AIza"),
    Rule("stripe", r"\b[rs]k_(?:live|test)_[A-Za-z0-9]{16,}", "k_(?:live|test)_"),
    Rule("web_token", r"\beyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]*", r"eyJ[A-Za-z0-9_-]+\.eyJ"),
    Rule("url_login", r"\b[a-z][a-z0-9+.-]{1,20}://[^\s/:@]{1,100}:([^\s/:@]{3,100})@", "://[^\\s/:@]+:", 1, 3),
)
BASE = ("assign", "access", "hex")


def _matches(text: Column, number: int, rule: Rule) -> Column:
    """All matches of a rule in order: the gap before each, its length, and whether it counts.

    The text between matches and the matches themselves make up the whole text, so
    their lengths give the places.
    """
    pattern = F.lit(rule.pattern)
    gaps = F.split(text, rule.pattern, -1)
    whole = F.regexp_extract_all(text, pattern, F.lit(0))
    sized = F.zip_with(gaps, whole, lambda gap, match: F.struct(F.length(gap).alias("gap"), F.length(match).alias("size")))
    # The text behind the last match has no match of its own.
    if rule.value:
        values = F.regexp_extract_all(text, pattern, F.lit(rule.value))
        pairs = F.zip_with(sized, values, lambda m, value: F.struct(m.alias("m"), (F.length(value) >= rule.least).alias("counts")))
    else:
        pairs = F.transform(sized, lambda m: F.struct(m.alias("m"), (m["size"] >= rule.least).alias("counts")))
    return F.transform(
        F.filter(pairs, lambda p: p["m"]["size"].isNotNull()),
        lambda p, i: F.struct(
            F.lit(number).alias("kind"), i.alias("i"), p["m"]["gap"].alias("gap"), p["m"]["size"].alias("size"), p["counts"].alias("counts")
        ),
    )


def _scan(contents: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Places of the rules that each content still needs (``todo``), with the rules tried."""
    none = F.array().cast("array<struct<kind:int,i:int,gap:int,size:int,counts:boolean>>")
    found = [
        F.when(F.array_contains("todo", rule.key) & F.col("text").rlike(rule.hint), _matches(F.col("text"), n, rule)).otherwise(none)
        for n, rule in enumerate(rules)
    ]
    # One row for each match and one for each content without any; the text goes no further.
    rows = contents.select("content", "todo", F.explode_outer(F.concat(*found)).alias("m")).select("content", "todo", "m.*")
    before = Window.partitionBy("content", "kind").orderBy("i").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    end = F.sum(F.col("gap") + F.col("size")).over(before).cast("int")
    place = F.struct((F.col("end") - F.col("size")).alias("start"), "kind", "end")
    return (
        rows.withColumn("end", end)
        .groupBy("content")
        .agg(F.first("todo").alias("tried"), F.array_sort(F.collect_list(F.when(F.col("counts"), place))).alias("places"))
        .select(
            "content", "tried",
            F.transform("places", lambda p: F.struct(
                p["start"].alias("start"), F.get(F.array(*(F.lit(r.key) for r in rules)), p["kind"]).alias("rule"), p["end"].alias("end"),
            )).alias("places"),
        )
    )


def update_ledger(texts: DataFrame, ledger: str, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Scan what the ledger lacks of ``texts`` (``content`` and ``text``) and add it; returns the ledger.

    The ledger is a Parquet folder with the columns ``content``, ``tried`` (rule versions)
    and ``places`` (start, rule version and end).
    """
    every = F.array(*(F.lit(rule.key) for rule in rules))
    contents = texts.groupBy("content").agg(F.first("text").alias("text"))
    known = stored_table(texts.sparkSession, ledger)
    if known is None:
        contents = contents.withColumn("todo", every)
    else:
        tried = known.groupBy("content").agg(F.flatten(F.collect_set("tried")).alias("tried"))
        missing = F.array_except(every, F.coalesce("tried", F.array().cast("array<string>")))
        contents = contents.join(tried, "content", "left").withColumn("todo", missing).filter(F.size("todo") > 0)
    _scan(contents, rules).write.mode("append").parquet(ledger)
    return texts.sparkSession.read.parquet(ledger)


def _listed(places: Column) -> Column:
    """Places as 'kind:start:end', joined by commas."""
    return F.array_join(F.transform(places, lambda p: F.concat_ws(":", p["kind"], p["start"], p["end"])), ",")


def scan_secrets(
    docs: DataFrame, ledger: str, rules: Sequence[Rule] = RULES, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Places that look like credentials in every row.

    Columns: the id and ``places``, an array of ``start``, ``kind`` and ``end`` (characters,
    the end exclusive), by start and then in the order of ``rules``. Matches of one kind do
    not overlap; those of different kinds may. Null counts as empty text. Every row comes
    back, repeated ones as often as they stand; other columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    content = F.sha2(text.cast("binary"), 256)
    found = update_ledger(docs.select(content.alias("content"), text.alias("text")), ledger, rules)
    order = F.create_map(*(F.lit(x) for n, rule in enumerate(rules) for x in (rule.key, n)))
    kinds = F.array(*(F.lit(rule.kind) for rule in rules))
    # Only contents with places of these rule versions are joined; any other row has none.
    own = F.filter("places", lambda p: p["rule"].isin([rule.key for rule in rules]))
    numbered = F.transform(own, lambda p: F.struct(p["start"].alias("start"), order[p["rule"]].alias("kind"), p["end"].alias("end")))
    found = found.select("content", F.explode(numbered).alias("place")).groupBy("content").agg(
        F.array_sort(F.collect_set("place")).alias("places")
    )
    # A content may stand in very many rows, so its rows are dealt into groups by id.
    salt = F.pmod(F.xxhash64(F.col(id_col)), F.lit(_SALTS)).cast("int")
    rows = docs.select(F.col(id_col).alias("id"), content.alias("content"), salt.alias("salt"))
    found = reliable_checkpoint(found)
    present = rows.groupBy("content", "salt").agg(F.lit(1).alias("one")).drop("one").join(found, "content")
    named = F.transform("places", lambda p: F.struct(p["start"].alias("start"), F.get(kinds, p["kind"]).alias("kind"), p["end"].alias("end")))
    return rows.join(present, ["content", "salt"], "left").select(
        F.col("id").alias(id_col), F.coalesce(named, F.array().cast("array<struct<start:int,kind:string,end:int>>")).alias("places")
    )


def summarize(found: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Scanned rows with the number of places of each basic kind, a digest of these, and all places as text."""
    base = F.filter("places", lambda p: p["kind"].isin(*BASE))

    def count(kind: str) -> Column:
        return F.size(F.filter("places", lambda p: p["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        id_col, *map(count, BASE), F.sha2(_listed(base).cast("binary"), 256).alias("base_sha256"), _listed(F.col("places")).alias("spans")
    )
