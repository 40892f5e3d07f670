"""Find licence statements with ordered signature rules, in Spark expressions only.

Hundreds of regexes are built from licence names and the forms in which texts refer to them.
A cheap test picks the texts that hold any rule's keyword, the keywords pick the rules
to try, and a detection inside the words of another of the same or a higher
priority is dropped.
"""

from __future__ import annotations

import json
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"
NOT_WORD = r"[^0-9A-Za-z\x{80}-\x{10FFFF}]+"

# Phrases that name a licence for certain: label and words.
PHRASES = (("mit", "under the mit license"), ("apache-2", "apache license version 2"), ("cc-by-nc", "cc by nc"))

# Licences: label, a word that every mention has, and a regex for the name in lower-case words.
NAMES = (
    ("mit", "mit", "mit"), ("apache-2", "apache", "apache(?: software)?(?: license)?(?: version)? 2(?: 0)?"),
    ("apache-1.1", "apache", "apache(?: software)?(?: license)?(?: version)? 1 1"),
    ("gpl-2", "gpl", "gpl ?v?2(?: 0)?"), ("gpl-3", "gpl", "gpl ?v?3(?: 0)?"), ("gpl", "gpl", "gpl"),
    ("gpl-2", "gnu", "gnu general public license(?: as published by the free software foundation)?(?: version| v)? ?2(?: 0)?"),
    ("gpl-3", "gnu", "gnu general public license(?: as published by the free software foundation)?(?: version| v)? ?3(?: 0)?"),
    ("gpl", "gnu", "gnu(?: general public)?"), ("lgpl", "lesser", "gnu lesser general public"),
    ("lgpl", "lgpl", "lgpl(?: ?v?[23](?: [01])?)?"), ("agpl-3", "affero", "gnu affero general public"),
    ("agpl-3", "agpl", "agpl(?: ?v?3(?: 0)?)?"), ("gfdl", "documentation", "gnu free documentation"),
    ("bsd-2", "bsd", "(?:bsd 2 clause|2 clause bsd|simplified bsd)"),
    ("bsd-3", "bsd", "(?:bsd 3 clause|3 clause bsd|new bsd|modified bsd)"), ("bsd", "bsd", "bsd"),
    ("mpl-2", "mozilla", "mozilla public(?: license)?(?: version| v)? ?2(?: 0)?"), ("mpl", "mozilla", "mozilla public"),
    ("epl", "eclipse", "eclipse public"), ("cddl", "cddl", "cddl(?: 1 [01])?"), ("isc", "isc", "isc"),
    ("zlib", "zlib", "zlib(?: libpng)?"), ("boost", "boost", "boost software"), ("artistic", "artistic", "artistic"),
    ("unlicense", "unlicense", "unlicense"), ("wtfpl", "wtfpl", "wtfpl"), ("ofl", "sil", "sil open font"),
    ("cc0", "cc0", "cc0(?: 1 0)?"), ("cc-by-nc-nd", "cc", "cc by nc nd(?: [1234] [05])?"),
    ("cc-by-nc-sa", "cc", "cc by nc sa(?: [1234] [05])?"), ("cc-by-nc", "cc", "cc by nc(?: [1234] [05])?"),
    ("cc-by-nd", "cc", "cc by nd(?: [1234] [05])?"), ("cc-by-sa", "cc", "cc by sa(?: [1234] [05])?"),
    ("cc-by", "cc", "cc by(?: [1234] [05])?"),
    ("cc-by-nc", "noncommercial", "creative commons attribution noncommercial"),
    ("cc-by-sa", "sharealike", "creative commons attribution sharealike"),
    ("cc-by", "creative", "creative commons attribution"), ("cc", "creative", "creative commons"),
)

# Keywords that may have the version in the same word, as in GPLv3.
JOINED = frozenset(("gpl", "lgpl", "agpl"))

# Forms of a mention with their priority and certainty; {} is the name.
FORMS = (
    ("licen[cs]ed under (?:the |a )?(?:terms of (?:the )?)?{}(?: licen[cs]e)?", 3, 0.95),
    ("released under (?:the |a )?(?:terms of (?:the )?)?{}(?: licen[cs]e)?", 3, 0.9),
    ("distributed under (?:the |a )?(?:terms of (?:the )?)?{}(?: licen[cs]e)?", 3, 0.9),
    ("available under (?:the |a )?(?:terms of (?:the )?)?{}(?: licen[cs]e)?", 3, 0.9),
    ("subject to (?:the )?(?:terms of (?:the )?)?{}(?: licen[cs]e)?", 3, 0.85),
    ("spdx licen[cs]e identifier {}", 3, 1.0),
    ("under (?:the )?{} licen[cs]e", 2, 0.8),
    ("{} licen[cs]e", 1, 0.6),
)

# Statements that name no licence: label, keyword, words, priority and certainty.
STATEMENTS = (
    ("all-rights-reserved", "reserved", "all rights reserved", 2, 0.8),
    ("public-domain", "domain", "(?:in|into|to) the public domain", 2, 0.7),
    ("copyright", "copyright", "copyright(?: c)?(?: [12][0-9]{3})+", 1, 0.5),
    ("proprietary", "permission", "without (?:the )?(?:prior )?(?:express )?(?:written )?permission", 1, 0.4),
)

_RULE = "label string, keyword string, pattern string, priority int, certainty double, sure boolean"


def signature_rules() -> list[dict]:
    """Every rule, the sure phrases first."""
    rows = [(label, max(words.split(), key=len), words, 9, 1.0, True) for label, words in PHRASES]
    rows += [
        (label, word, form.format(name), priority, certainty, False)
        for label, word, name in NAMES
        for form, priority, certainty in FORMS
    ]
    rows += [(*row, False) for row in STATEMENTS]
    fields = [field.split()[0] for field in _RULE.split(", ")]
    return [dict(zip(fields, (a, f" {b}" if b in JOINED else f" {b} ", f"(?<= ){c}(?= )", *rest), strict=True)) for a, b, c, *rest in rows]


def keyword_test() -> str:
    """A regex that finds a keyword of any rule in a text as it is written."""
    letter = WORD.removesuffix("+")
    words = sorted({rule["keyword"] for rule in signature_rules()})
    return f"(?i)(?<!{letter})(?:{'|'.join(w.strip() + (f'(?!{letter})' if w.endswith(' ') else '') for w in words)})"


def _spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def _detections(words: Column, rule: Column) -> Column:
    """The first word and the word after the last of each place where the rule's regex matches."""
    open_, close = F.lit("\x01"), F.lit("\x02")
    marked = F.regexp_replace(words, rule["pattern"], F.lit("\x01$0\x02"))
    pieces = F.split(marked, "\x01")

    def place(piece: Column, i: Column) -> Column:
        start = _spaces(F.call_function("substring_index", marked, open_, i)) - 1
        length = _spaces(F.call_function("substring_index", piece, close, F.lit(1))) + 1
        return F.struct(
            start.alias("start"), (start + length).alias("stop"), rule["label"].alias("label"),
            rule["priority"].alias("priority"), rule["certainty"].alias("certainty"), rule["sure"].alias("sure"),
        )

    return F.filter(F.transform(pieces, place), lambda d: d["start"] >= 0)


def license_statements(docs: DataFrame) -> DataFrame:
    """Add ``found``, the licence statements of each text, and ``n_words``.

    Each has ``start`` and ``stop`` (words from 0, the second excluded), ``label``,
    ``priority``, ``certainty`` and ``sure``. Texts that are null, empty or without a
    statement have an empty array. Columns of these names are replaced.
    """
    rules = F.from_json(F.lit(json.dumps(signature_rules())), f"array<struct<{_RULE.replace(' ', ':').replace(',:', ',')}>>")
    lower = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    words = F.concat(F.lit(" "), F.trim(F.regexp_replace(lower, NOT_WORD, " ")), F.lit(" "))
    none = F.array().cast("array<string>")
    gated = docs.withColumns({
        "n_words": F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint"),
        "found": F.when(F.col("text").rlike(keyword_test()), F.array(words)).otherwise(none),
    })
    # The array of at most one text keeps the word form from being worked out once for each rule.
    all_ = F.flatten(F.transform("found", lambda text: F.flatten(F.transform(
        F.filter(rules, lambda rule: F.contains(text, rule["keyword"])), lambda rule: _detections(text, rule)
    ))))

    def outer(o: Column, d: Column) -> Column:
        wider = (o["start"] < d["start"]) | (o["stop"] > d["stop"]) | (o["priority"] > d["priority"])
        return (o["start"] <= d["start"]) & (o["stop"] >= d["stop"]) & (o["priority"] >= d["priority"]) & wider

    kept = F.flatten(F.transform(F.array("found"), lambda every: F.filter(
        every, lambda d: d["sure"] | ~F.exists(every, lambda o: outer(o, d))
    )))
    return gated.withColumn("found", all_).withColumn("found", kept)


def _labels(column: str) -> Column:
    labels = F.transform(column, lambda d: d["label"])
    return F.array_join(F.array_sort(F.array_distinct(labels)), ",")


def license_labels(docs: DataFrame) -> DataFrame:
    """Per document, the places of the sure phrases and the labels of all statements."""
    found = license_statements(docs.select("doc_id", "text"))
    sure = F.filter("found", lambda d: d["sure"])
    starts = F.transform("sure", lambda d: d["start"].cast("bigint"))
    return found.withColumn("sure", sure).select(
        "doc_id",
        "n_words",
        F.size("sure").cast("bigint").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        _labels("sure").alias("base_labels"),
        _labels("found").alias("labels"),
        F.coalesce(F.array_max(F.transform("found", lambda d: d["certainty"])), F.lit(0.0)).alias("score"),
    )
