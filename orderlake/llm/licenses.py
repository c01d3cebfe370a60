"""License scan of whole texts by ordered signature rules, with built-in functions only.

A rule is a regular expression over lower-case words, tied to the word it starts with.  Most texts
hold none of the keywords and are passed over at once.  In the others, rules are tried where their
first word stands.  Where detections overlap, one that lies inside another of the same or a higher
priority is dropped, so that `apache license version 2.0` isn't also reported as `apache`.
"""

from __future__ import annotations

import re
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.store import table

GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"  # between words: ASCII but letters and digits
# A text without any of these holds no license phrase: every match of a rule has one of them.
KEYWORDS = f"(?i)licen|lizenz|gpl|bsd|spdx|commons|public{GAP}domain|cc{GAP}(?:by|0|zero)|cc0"
LONGEST = 24  # words in a detection at most

# Phrases that count wherever they stand, and their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Label: the names a license goes by, as lower-case words.
NAMES = {
    "gpl": ["gnu general public licen[cs]e", "general public licen[cs]e", "gnu gpl", "gpl"],
    "lgpl": ["gnu lesser general public licen[cs]e", "lesser general public licen[cs]e", "gnu library general public licen[cs]e", "gnu lgpl", "lgpl"],
    "agpl": ["gnu affero general public licen[cs]e", "affero general public licen[cs]e", "gnu agpl", "agpl"],
    "gfdl": ["gnu free documentation licen[cs]e", "free documentation licen[cs]e"],
    "apache": ["apache software licen[cs]e", "apache licen[cs]e", "apache public licen[cs]e"],
    "mit": ["mit licen[cs]e", "mit x11 licen[cs]e", "expat licen[cs]e", "x11 licen[cs]e"],
    "bsd": ["bsd licen[cs]e", "bsd style licen[cs]e", "berkeley software distribution licen[cs]e"],
    "bsd-2-clause": ["bsd 2 clause(?: licen[cs]e)?", "simplified bsd licen[cs]e", "freebsd licen[cs]e"],
    "bsd-3-clause": ["bsd 3 clause(?: licen[cs]e)?", "new bsd licen[cs]e", "modified bsd licen[cs]e", "revised bsd licen[cs]e"],
    "bsd-4-clause": ["bsd 4 clause(?: licen[cs]e)?", "original bsd licen[cs]e"],
    "mpl": ["mozilla public licen[cs]e"],
    "epl": ["eclipse public licen[cs]e"],
    "edl": ["eclipse distribution licen[cs]e"],
    "cddl": ["common development and distribution licen[cs]e"],
    "cpl": ["common public licen[cs]e"],
    "eupl": ["european union public licen[cs]e"],
    "osl": ["open software licen[cs]e"],
    "afl": ["academic free licen[cs]e"],
    "artistic": ["artistic licen[cs]e", "perl artistic licen[cs]e"],
    "isc": ["isc licen[cs]e"],
    "zlib": ["zlib licen[cs]e", "zlib libpng licen[cs]e"],
    "bsl": ["boost software licen[cs]e"],
    "busl": ["business source licen[cs]e"],
    "psf": ["python software foundation licen[cs]e", "psf licen[cs]e", "python licen[cs]e"],
    "php": ["php licen[cs]e"],
    "ruby": ["ruby licen[cs]e"],
    "ofl": ["sil open font licen[cs]e", "open font licen[cs]e"],
    "odbl": ["open database licen[cs]e", "open data commons open database licen[cs]e"],
    "odc-by": ["open data commons attribution licen[cs]e"],
    "pddl": ["public domain dedication and licen[cs]e"],
    "ms-pl": ["microsoft public licen[cs]e"],
    "ms-rl": ["microsoft reciprocal licen[cs]e"],
    "upl": ["universal permissive licen[cs]e"],
    "unlicense": ["the unlicen[cs]e"],
    "wtfpl": ["do what the fuck you want to public licen[cs]e"],
    "sspl": ["server side public licen[cs]e"],
    "elastic": ["elastic licen[cs]e"],
    "openssl": ["openssl licen[cs]e"],
    "llama": ["llama (?:\\d )?community licen[cs]e"],
    "openrail": ["open rail(?: m)? licen[cs]e", "openrail(?: m)? licen[cs]e"],
    "cc0": ["cc0", "cc zero", "creative commons zero"],
    "cc-by": ["cc by", "creative commons attribution"],
    "cc-by-sa": ["cc by sa", "creative commons attribution share ?alike"],
    "cc-by-nd": ["cc by nd", "creative commons attribution no ?deriv(?:ative)?s"],
    "cc-by-nc": ["cc by nc", "creative commons attribution non ?commercial"],
    "cc-by-nc-sa": ["cc by nc sa", "creative commons attribution non ?commercial share ?alike"],
    "cc-by-nc-nd": ["cc by nc nd", "creative commons attribution non ?commercial no ?deriv(?:ative)?s"],
    "public-domain": ["public domain"],
}

VERSION = r"(?:(?: international| unported| licen[cs]e)*(?: version| v)? v?(\d{1,2}(?: \d)?))"
JOINED = r"^([al]?gpl)v?\d{1,2}$"  # a name and its version in one word, as in gplv3
# Wording around a name, in rising priority, with the confidence that it states a license.
GRANT = "under (?:the )?(?:terms of )?(?:the |an? )?"
FORMS = [
    ("{name}()", 0.5),
    ("{name}{version}", 0.7),
    (GRANT + "{name}()", 0.9),
    (GRANT + "{name}{version}", 0.95),
    ("spdx license identifier {label}(?: (\\d(?: \\d)?))?(?: only| or later)?", 1.0),
]


def rules() -> list[dict]:
    """All rules: every phrase, and every license name in every form."""
    out = [
        {"first": phrase.split()[0], "keyword": phrase, "pattern": f"^{phrase}()(?= |$)", "label": label, "priority": 0, "score": 0.5, "base": True}
        for phrase, label in PHRASES.items()
    ]
    for label, names in NAMES.items():
        for priority, (form, score) in enumerate(FORMS, 1):
            for name in names if "{name}" in form else names[:1]:
                version = VERSION.replace(" v?(", " ?v?(") if name.endswith("gpl") else VERSION
                pattern = form.format(name=name, version=version, label=label.replace("-", " "))
                needed = re.sub(r"\(\?:[^()]*\)\?", "", name)  # without what may be missing
                keyword = "spdx" if "{name}" not in form else next(k for k in ("licen", "gpl", "cc", "commons", "domain", "bsd") if k in needed)
                first = pattern.split()[0].split("(")[0]
                out.append({"first": first, "keyword": keyword, "pattern": f"^{pattern}(?= |$)", "label": label, "priority": priority, "score": score, "base": False})
    return out


def _detections(words: Column) -> Column:
    """start, end, priority, label, score and base of every match of every rule, in text order."""
    known: dict[str, list[str]] = {}
    for rule in rules():
        fields = ", ".join(f"'{name}', " + (f"r'{value}'" if isinstance(value, str) else f"{value}".lower() + "D" * isinstance(value, float)) for name, value in rule.items())
        known.setdefault(rule["first"], []).append(f"named_struct({fields})")
    by_first = F.expr("map(" + ", ".join(f"'{first}', array({', '.join(own)})" for first, own in known.items()) + ")")
    firsts = F.lit(list(known))
    starts = F.filter(F.sequence(F.lit(0), F.size(words) - 1), lambda i: F.array_contains(firsts, F.get(words, i)) | F.get(words, i).rlike(JOINED))
    places = F.transform(starts, lambda i: F.struct(i.alias("start"), F.regexp_replace(F.get(words, i), JOINED, "$1").alias("first"), F.array_join(F.slice(words, i + 1, LONGEST), " ").alias("text")))

    def tried(place: Column) -> Column:
        able = F.filter(F.try_element_at(by_first, place["first"]), lambda r: F.contains(place["text"], r["keyword"]) & F.regexp_like(place["text"], r["pattern"]))
        return F.transform(able, lambda r: found(place, r))

    def found(place: Column, rule: Column) -> Column:
        length = F.size(F.split(F.regexp_extract_all(place["text"], rule["pattern"], F.lit(0))[0], " "))
        version = F.regexp_extract_all(place["text"], rule["pattern"], F.lit(1))[0]
        label = F.concat(rule["label"], F.when(version != "", F.concat(F.lit("-"), F.replace(version, F.lit(" "), F.lit(".")))).otherwise(""))
        return F.struct(
            place["start"].alias("start"),
            (-place["start"] - length).alias("minus_end"),
            (-rule["priority"]).alias("minus_priority"),
            label.alias("label"),
            rule["score"].alias("score"),
            rule["base"].alias("base"),
        )

    return F.array_sort(F.flatten(F.transform(places, tried)))


def _unsuppressed(detections: Column) -> Column:
    """labels and best score of the detections that lie inside no earlier one of their priority or
    a higher one.  Sorted as they are, whatever contains a detection comes before it."""
    levels = len(FORMS) + 1
    start = F.struct(
        F.array().cast("array<string>").alias("labels"),
        F.lit(0.0).alias("score"),
        F.array_repeat(F.lit(0), levels).alias("reach"),  # furthest end so far, by least priority
    )

    def step(done: Column, x: Column) -> Column:
        end, priority = -x["minus_end"], -x["minus_priority"]
        stays = F.get(done["reach"], priority) < end
        return F.struct(
            F.when(stays, F.array_union(done["labels"], F.array(x["label"]))).otherwise(done["labels"]).alias("labels"),
            F.when(stays, F.greatest(done["score"], x["score"])).otherwise(done["score"]).alias("score"),
            F.transform(done["reach"], lambda at, level: F.when(level <= priority, F.greatest(at, end)).otherwise(at)).alias("reach"),
        )

    return F.aggregate(detections, start, step)


def scanned(documents: DataFrame) -> DataFrame:
    """One row per row of `documents` (doc_id, text): the licenses that its text names.

    Returns doc_id, n_words, n_base (places where one of PHRASES stands), first_word and last_word
    (where the first and the last of these starts, counted in words from 0, else null), base_labels
    (theirs), labels (with those of the rules) and score (confidence of the best detection, 0
    without any).  A null or empty text has no words and no labels.  Repeated rows get a row each;
    other columns are ignored.
    """
    cut = lambda text: F.array_remove(F.split(text, GAP), "")
    words = cut(F.translate("text", string.ascii_uppercase, string.ascii_lowercase))
    hopeful = F.coalesce(F.col("text").rlike(KEYWORDS), F.lit(False))
    plain = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    counted = plain.select("doc_id", F.size(cut("text")).cast("long").alias("n_words"), F.when(hopeful, F.col("text")).alias("text"))
    # `words` is a column of its own, as functions over arrays would cut the text anew at every word
    looked = counted.select("doc_id", "n_words", F.when(F.col("n_words") > 0, words).alias("words"))
    looked = looked.select("doc_id", "n_words", F.when(F.size("words") > 0, _detections(F.col("words"))).alias("found"))
    base = F.filter("found", lambda x: x["base"])
    looked = looked.select("doc_id", "n_words", base.alias("base"), F.when(F.size("found") > 0, _unsuppressed(F.col("found"))).alias("kept"))
    base_labels = F.coalesce(F.array_distinct(F.col("base.label")), F.array().cast("array<string>"))
    labels = F.array_union(base_labels, F.coalesce(F.col("kept.labels"), F.array().cast("array<string>")))
    return looked.select(
        "doc_id",
        "n_words",
        F.coalesce(F.size("base"), F.lit(0)).cast("long").alias("n_base"),
        F.array_min("base.start").cast("long").alias("first_word"),
        F.array_max("base.start").cast("long").alias("last_word"),
        F.array_join(F.array_sort(base_labels), ",").alias("base_labels"),
        F.array_join(F.array_sort(labels), ",").alias("labels"),
        F.coalesce("kept.score", F.lit(0.0)).alias("score"),
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licenses named in each document."""
    return scanned(table(spark, folder, "documents"))
