"""License mentions in texts, by ordered signature rules on Spark columns only.

A text that has none of the phrases that the rules need is done after that
test. In the others each word that can begin a signature is looked at with the
words around it: the rules of that word are tried in order of priority, and the
first that matches gives a detection. A detection inside the span of another of
the same or higher priority is dropped.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.llm.license_rules import BEFORE, LONGEST, any_needed, rules

# Phrases that are always reported, whatever the rules make of their surroundings.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
_NO_WORD = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def _rule_table() -> Column:
    """Rules by the word they begin with, as a constant map."""
    by_word: dict[str, list] = {}
    for rule in sorted(rules(), key=lambda rule: rule.priority):
        entry = {"priority": rule.priority, "label": rule.label, "pattern": rule.pattern, "before": rule.before}
        by_word.setdefault(rule.keyword, []).append(entry)
    kind = "map<string, array<struct<priority: int, label: string, pattern: string, before: string>>>"
    return F.from_json(F.lit(json.dumps(by_word)), kind)


def _starts(words: Column, phrase: str) -> Column:
    """Places where the phrase's words stand one after the other."""
    first, *rest = phrase.split()

    def here(i: Column) -> Column:
        same = F.get(words, i) == first
        for ahead, word in enumerate(rest, 1):
            same = same & F.coalesce(F.get(words, i + ahead) == word, F.lit(False))
        return same

    return F.filter(F.sequence(F.lit(0), F.size(words) - 1), here)


def _word_count(text: Column) -> Column:
    gaps = F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))
    return F.when(text == "", 0).otherwise(gaps + 1)


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Words, phrases and licenses of every row.

    Columns: the id; ``n_words``; ``n_base``, the number of places of the phrases in
    ``PHRASES``, with ``first_word`` and ``last_word``, their smallest and largest
    start (null without any); ``base_labels`` and ``labels``, sorted, distinct and
    joined by commas (empty without any); ``score``, 1 for a phrase, a sentence of a
    license text or a mention with its version, 0.7 for a name alone, 0 for none; and ``detections`` with label,
    first word and word behind the last. Words are runs of digits, letters and other
    non-ASCII characters. Null counts as empty; repeated rows give equal results.
    """
    table = _rule_table()
    first_words = sorted({rule.keyword for rule in rules()})
    plain = F.trim(F.lower(F.regexp_replace(F.coalesce(F.col(text_col), F.lit("")), _NO_WORD, " ")))
    texts = docs.select(F.col(id_col).alias("id"), plain.alias("plain"))
    words = F.when(F.col("plain").rlike(any_needed()), F.split("plain", " "))
    read = texts.select("id", _word_count(F.col("plain")).cast("long").alias("n_words"), words.alias("words"))

    def look(i: Column) -> Column:
        ahead = F.array_join(F.slice("words", i + 1, LONGEST), " ")
        behind = F.array_join(F.slice("words", F.greatest(i - BEFORE, F.lit(0)) + 1, F.least(i, F.lit(BEFORE))), " ")
        tried = F.filter(
            F.element_at(table, F.get("words", i)),
            lambda r: F.regexp_like(ahead, r["pattern"]) & ((r["before"] == "") | F.regexp_like(behind, r["before"])),
        )
        rule = F.get(tried, 0)
        end = i + _word_count(F.regexp_substr(ahead, rule["pattern"]))
        return F.struct(i.alias("start"), end.alias("end"), rule["priority"].alias("priority"), rule["label"].alias("label"))

    places = F.filter(F.sequence(F.lit(0), F.size("words") - 1), lambda i: F.get("words", i).isin(first_words))
    seen = F.filter(F.transform(places, look), lambda d: d["label"].isNotNull())

    def outermost(d: Column, i: Column) -> Column:
        # Only detections that begin at most LONGEST words before can contain this one.
        before = F.slice("seen", F.greatest(i - LONGEST, F.lit(0)) + 1, F.least(i, F.lit(LONGEST)))
        return ~F.exists(before, lambda e: (e["end"] >= d["end"]) & (e["priority"] <= d["priority"]))

    none = F.array().cast("array<int>")
    found = read.select(
        "id", "n_words", seen.alias("seen"),
        *(F.coalesce(_starts(F.col("words"), phrase), none).alias(label) for phrase, label in PHRASES.items()),
    ).withColumn("kept", F.filter("seen", outermost))
    labels = PHRASES.values()
    starts = F.concat(*labels)
    base = F.array_compact(F.array(*(F.when(F.size(label) > 0, F.lit(label)) for label in sorted(labels))))
    kept = F.coalesce(F.transform("kept", lambda d: d["label"]), F.array().cast("array<string>"))
    exact = F.coalesce(F.exists("kept", lambda d: d["priority"] < 3), F.lit(False))
    score = F.when((F.size(starts) > 0) | exact, 1.0).when(F.size(kept) > 0, 0.7).otherwise(0.0)
    return found.select(
        F.col("id").alias(id_col),
        "n_words",
        F.size(starts).cast("long").alias("n_base"),
        F.array_min(starts).cast("long").alias("first_word"),
        F.array_max(starts).cast("long").alias("last_word"),
        F.array_join(base, ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_distinct(F.concat(base, kept))), ",").alias("labels"),
        score.alias("score"),
        F.coalesce(
            F.transform("kept", lambda d: F.struct(d["label"].alias("label"), d["start"].alias("start"), d["end"].alias("end"))),
            F.array().cast("array<struct<label:string,start:int,end:int>>"),
        ).alias("detections"),
    )
