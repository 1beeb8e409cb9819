"""Find license notices in text with ordered signature rules.

A text is read as lower-case words with single spaces. ``RULES`` holds one regular expression
for each licence, version and way to name it. A rule runs only where a word starts with its keyword, and only
texts with such a word for some rule are searched at all. Where detections overlap, one that lies within another of the same or higher
priority is dropped, so "cc by nc 4.0" is not also "cc by". Three plain phrases are always
counted and labelled as well (``PHRASES``). Only DataFrame functions are used, and no rows are moved.

Defined results: a null text has no words and no labels; of repeated rows each is judged.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.session import read_table

#: Phrases that are counted wherever their words stand in a row, with their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
#: Characters outside words, A-Z apart, which are read in lower case.
BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Licence families: label, keyword, wording, versions. Wordings match text as words with single spaces,
#: and each match has a word that starts with the keyword.
FAMILIES = (
    ("apache", "apache", "apache(?: software)?(?: license)?", ("1.0", "1.1", "2.0")),
    ("mit", "mit", "mit(?: x11)?", ()),
    ("bsd-2-clause", "bsd", "(?:bsd 2 clause|2 clause bsd|simplified bsd)", ()),
    ("bsd-3-clause", "bsd", "(?:bsd 3 clause|3 clause bsd|new bsd|modified bsd)", ()),
    ("bsd-4-clause", "bsd", "(?:bsd 4 clause|4 clause bsd|original bsd)", ()),
    ("0bsd", "0bsd", "0bsd", ()),
    ("0bsd", "bsd", "(?:zero clause bsd|bsd zero clause)", ()),
    ("gpl", "general", "(?:gnu )?general public license", ("1.0", "2.0", "3.0")),
    ("gpl", "gpl", "(?:gnu )?gpl", ("1.0", "2.0", "3.0")),
    ("lgpl", "lesser", "(?:gnu )?(?:lesser|library) general public license", ("2.0", "2.1", "3.0")),
    ("lgpl", "lgpl", "(?:gnu )?lgpl", ("2.0", "2.1", "3.0")),
    ("agpl", "affero", "(?:gnu )?affero general public license", ("1.0", "3.0")),
    ("agpl", "agpl", "(?:gnu )?agpl", ("1.0", "3.0")),
    ("gfdl", "documentation", "(?:gnu )?free documentation license", ("1.1", "1.2", "1.3")),
    ("mpl", "mozilla", "mozilla public license", ("1.0", "1.1", "2.0")),
    ("epl", "eclipse", "eclipse public license", ("1.0", "2.0")),
    ("cddl", "distribution", "common development and distribution license", ("1.0", "1.1")),
    ("eupl", "european", "european union public licen[cs]e", ("1.0", "1.1", "1.2")),
    ("cecill", "cecill", "cecill(?: free software license agreement)?", ("1.0", "2.0", "2.1")),
    ("artistic", "artistic", "(?:perl )?artistic license", ("1.0", "2.0")),
    ("osl", "open", "open software license", ("1.0", "2.0", "2.1", "3.0")),
    ("afl", "academic", "academic free license", ("1.1", "1.2", "2.0", "2.1", "3.0")),
    ("odbl", "database", "open database license", ("1.0",)),
    ("odc-by", "data", "open data commons attribution license", ("1.0",)),
    ("ofl", "font", "(?:sil )?open font license", ("1.0", "1.1")),
    ("bsl", "boost", "boost software license", ("1.0",)),
    ("ms-pl", "microsoft", "microsoft public license", ()),
    ("isc", "isc", "isc", ()),
    ("zlib", "zlib", "zlib(?: libpng)?", ()),
    ("unlicense", "unlicense", "unlicense", ()),
    ("wtfpl", "wtfpl", "wtfpl", ("1.0", "2.0")),
    ("cc0", "cc0", "(?:creative commons )?cc0", ("1.0",)),
    *((f"cc-{part}", key, f"{name} {words}(?: license)?", ("1.0", "2.0", "2.5", "3.0", "4.0"))
      for key, name, by in (("cc", "cc", "by"), ("commons", "(?:creative commons|cc)", "attribution"))
      for part, words in (("by", by), ("by-sa", f"{by} (?:sa|share ?alike)"), ("by-nc", f"{by} (?:nc|non ?commercial)"), ("by-nd", f"{by} (?:nd|no ?deriv(?:ative)?s?)"),
                          ("by-nc-sa", f"{by} (?:nc|non ?commercial) (?:sa|share ?alike)"), ("by-nc-nd", f"{by} (?:nc|non ?commercial) (?:nd|no ?deriv(?:ative)?s?)"))),
)
#: Ways to name a licence: priority, confidence, and the words around its wording {x} and version {v}.
NOTICE = "(?:licensed|released|distributed|available|published|made available|redistribute it and or modify it) (?:under|by) (?:the )?(?:terms of )?(?:the )?"
FORMS = ((3, 1.0, NOTICE + "{x}{v}(?: license)?"), (3, 1.0, "spdx license identifier {x}{v}"), (2, 0.8, "{x}{v} license"))
#: Wordings that stand alone: label, keyword, pattern, confidence.
SINGLE = (
    ("public-domain", "domain", "(?:released into|placed in|dedicated to|in) the public domain", 0.9),
    ("copyright", "copyright", r"copyright(?: c)? (?:19|20)\d\d", 0.6),
    ("reserved", "reserved", "(?:all|some|no) rights reserved", 0.6),
    ("proprietary", "confidential", "(?:proprietary and confidential|confidential and proprietary)", 0.8),
    ("no-warranty", "warranty", "(?:provided as is )?without (?:any )?warranty(?: of any kind)?", 0.4),
)


@dataclass(frozen=True)
class Rule:
    label: str
    keyword: str
    pattern: str
    priority: int
    confidence: float


def build_rules() -> tuple[Rule, ...]:
    """One rule for each licence family, version (and none), and way to name it."""
    rules = [Rule(label, key, pattern, 1, confidence) for label, key, pattern, confidence in SINGLE]
    for label, key, wording, versions in FAMILIES:
        for version in ("", *versions):
            major, _, minor = version.partition(".")
            number = f",? ?(?:version |v ?)?{major}" + (f"(?: {minor})?" if minor == "0" else f" {minor}") if version else ""
            for priority, confidence, form in FORMS:
                rules.append(Rule(f"{label}-{version}" if version else label, key, form.format(x=wording, v=number), priority + bool(version), confidence))
    return tuple(rules)


RULES = build_rules()
#: Any text with a detection or one of PHRASES has a word that starts like this.
LIKELY = "(?i)(?<![0-9A-Za-z\\x{80}-\\x{10FFFF}])(?:" + "|".join(sorted({r.keyword for r in RULES} | {p.split()[0] for p in PHRASES})) + ")"


#: What a detection holds.
MATCH = "struct<label:string,priority:int,confidence:double,first:int,end:int>"
#: Texts are searched in parts of so many characters; no rule matches more than ``LONGEST``.
PART, LONGEST = 4000, 250


def as_words(text: Column) -> Column:
    """The text's words in lower case, with one space before, between and after them."""
    return F.concat(F.lit(" "), F.ltrim(F.regexp_replace(F.concat(F.translate(text, UPPER, LOWER), F.lit(" ")), BETWEEN, " ")))


def matches(words: Column) -> Column:
    """All rules' matches in a stretch of words: label, priority, confidence, and first and end character."""
    by_keyword = [{"keyword": f" {k}", "rules": [asdict(r) | {"pattern": f"(?<= ){r.pattern}(?= )"} for r in RULES if r.keyword == k]} for k in sorted({r.keyword for r in RULES})]
    rules = F.from_json(F.lit(json.dumps(by_keyword)), "array<struct<keyword string, rules array<struct<label string, pattern string, priority int, confidence double>>>>")
    none = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{MATCH}>").alias("found"))

    def places(rule: Column) -> Column:
        def add(state: Column, x: Column) -> Column:
            first = state["at"] + F.length(x["between"])
            end = first + F.length(x["match"])
            match = F.struct(rule["label"].alias("label"), rule["priority"].alias("priority"), rule["confidence"].alias("confidence"), first.alias("first"), end.alias("end"))
            return F.struct(end.alias("at"), F.concat(state["found"], F.array(match)).alias("found"))

        parts = F.arrays_zip(F.split(words, rule["pattern"], -1).alias("between"), F.regexp_extract_all(words, rule["pattern"], F.lit(0)).alias("match"))
        return F.filter(F.aggregate(parts, none, add)["found"], lambda x: x["end"].isNotNull())

    return F.flatten(F.transform(F.flatten(F.transform(F.filter(rules, lambda k: F.contains(words, k["keyword"])), lambda k: k["rules"])), places))


def outermost(found: Column) -> Column:
    """The matches that do not lie within another of higher priority, or of the same priority and longer."""
    size = lambda x: x["end"] - x["first"]
    within = lambda x, y: (y["first"] <= x["first"]) & (y["end"] >= x["end"]) & ((y["priority"] > x["priority"]) | ((y["priority"] == x["priority"]) & (size(y) > size(x))))
    return F.filter(found, lambda x: ~F.exists(found, lambda y: within(x, y)))


def detections(parts: Column) -> Column:
    """The outermost matches in a text of words, which is given in parts of ``PART`` characters.

    Each part is searched with the ends of its neighbours, so that time grows with the text and not with its square.
    """
    with_ends = F.transform(parts, lambda part, i: F.concat(F.when(i > 0, F.right(F.get(parts, i - 1), F.lit(LONGEST))).otherwise(""), part,
                                                            F.coalesce(F.left(F.get(parts, i + 1), F.lit(LONGEST)), F.lit(""))))

    def own(found: Column, i: Column) -> Column:
        before = F.when(i > 0, LONGEST).otherwise(0)
        inside = F.filter(outermost(found), lambda x: (x["first"] >= before) & (x["first"] < before + PART))
        return F.transform(inside, lambda x: x.withField("first", x["first"] + i * PART - before).withField("end", x["end"] + i * PART - before))

    return F.flatten(F.transform(F.transform(with_ends, matches), own))


def scan(docs: DataFrame) -> DataFrame:
    """Per document (doc_id, text): n_words, n_base, first_word, last_word, base_labels, labels and score, and its ``detections``.

    ``first_word`` and ``last_word`` are where the first and last phrase of ``PHRASES`` start, in words; ``score`` is the best detection's confidence.
    """
    text = F.coalesce("text", F.lit(""))
    docs = docs.select("doc_id", F.regexp_count(text, F.lit(BETWEEN.replace("[", "[^").replace("\\x60", "\\x40\\x5B-\\x60"))).cast("long").alias("n_words"),
                       F.when(text.rlike(LIKELY), as_words(text)).alias("words"))
    any_phrase = "(?:" + "|".join(PHRASES) + ") "
    place = lambda before: F.when(F.length(before) > 0, F.length(before) - F.length(F.replace(before, F.lit(" "), F.lit(""))) - 1).cast("long")
    docs = docs.withColumn("parts", F.regexp_extract_all("words", F.lit(f"(?s).{{1,{PART}}}"), F.lit(0)))
    docs = docs.select("doc_id", "n_words", detections(F.col("parts")).alias("detections"),
                       *[F.regexp_count("words", F.lit(f"(?<= ){p}(?= )")).alias(label) for p, label in PHRASES.items()],
                       place(F.regexp_extract("words", f"(?s)^(.*? ){any_phrase}", 1)).alias("first_word"), place(F.regexp_extract("words", f"(?s)^(.* ){any_phrase}", 1)).alias("last_word"))
    base = F.filter(F.array(*[F.when(F.col(f"`{label}`") > 0, label) for label in PHRASES.values()]), lambda x: x.isNotNull())
    found = F.coalesce("detections", F.array().cast(f"array<{MATCH}>"))
    both = F.array_sort(F.array_union(base, F.transform(found, lambda x: x["label"])))
    score = F.greatest(F.coalesce(F.array_max(F.transform(found, lambda x: x["confidence"])), F.lit(0.0)), F.when(F.size(base) > 0, 0.5).otherwise(0.0))
    return docs.select("doc_id", "n_words", F.coalesce(sum(F.col(f"`{x}`") for x in PHRASES.values()), F.lit(0)).cast("long").alias("n_base"), "first_word", "last_word",
                       F.array_join(F.array_sort(base), ",").alias("base_labels"), F.array_join(both, ",").alias("labels"), score.alias("score"), found.alias("detections"))


def license_scan_job(spark: SparkSession, folder: str) -> DataFrame:
    """License notices in every document."""
    return scan(read_table(spark, folder, "documents").select("doc_id", "text")).drop("detections")
