"""Finding licence notices with ordered signature rules.

A text is first reduced to lower-case words joined by single spaces. Keywords decide
whether a rule's pattern is tried at all. Where detections overlap, one that lies inside
another is dropped, and of equal ones the rule with the higher priority stays. Everything
is built-in column functions.
"""

from __future__ import annotations

import json
from functools import reduce
from operator import add, and_, or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import before_each, documents, once

# Phrases that are always reported, with their labels.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# Label; how the licence is called in running text; its short identifier as words; a keyword
# that every such name holds.
LICENSES = [
    ("mit", "mit( x11)? licen[cs]e", "mit", " mit"),
    ("apache-1.1", "apache (software )?licen[cs]e( version)? 1 1", "apache 1 1", " apache"),
    ("apache-2", "apache (software )?licen[cs]e( version)? 2( 0)?", "apache 2 0", " apache"),
    ("gpl-1", "gnu general public licen[cs]e( version| v)? ?1", "gpl 1 0", " gnu general public licen"),
    ("gpl-2", "gnu general public licen[cs]e( as published by the free software foundation)?( either)?( version| v)? ?2", "gpl 2 0", " gnu general public licen"),
    ("gpl-3", "gnu general public licen[cs]e( as published by the free software foundation)?( either)?( version| v)? ?3", "gpl 3 0", " gnu general public licen"),
    ("lgpl-2.0", "gnu library general public licen[cs]e( version| v)? ?2", "lgpl 2 0", " gnu library general public licen"),
    ("lgpl-2.1", "gnu lesser general public licen[cs]e( version| v)? ?2 1", "lgpl 2 1", " gnu lesser general public licen"),
    ("lgpl-3", "gnu lesser general public licen[cs]e( version| v)? ?3", "lgpl 3 0", " gnu lesser general public licen"),
    ("agpl-3", "gnu affero general public licen[cs]e( version| v)? ?3", "agpl 3 0", " gnu affero general public licen"),
    ("gfdl", "gnu free documentation licen[cs]e", "gfdl 1 [123]", " gnu free documentation licen"),
    ("bsd-2", "(bsd 2 clause|simplified bsd|freebsd) licen[cs]e", "bsd 2 clause", "bsd"),
    ("bsd-3", "((new|modified|revised) bsd|bsd 3 clause) licen[cs]e", "bsd 3 clause", " bsd"),
    ("bsd-4", "(original bsd|bsd 4 clause) licen[cs]e", "bsd 4 clause", " bsd"),
    ("0bsd", "(zero clause bsd|bsd zero clause) licen[cs]e", "0bsd", " bsd"),
    ("isc", "isc licen[cs]e", "isc", " isc licen"),
    ("mpl-1.1", "mozilla public licen[cs]e( version| v)? ?1 1", "mpl 1 1", " mozilla public licen"),
    ("mpl-2", "mozilla public licen[cs]e( version| v)? ?2 0", "mpl 2 0", " mozilla public licen"),
    ("epl-1", "eclipse public licen[cs]e( version| v)? ?1 0", "epl 1 0", " eclipse public licen"),
    ("epl-2", "eclipse public licen[cs]e( version| v)? ?2 0", "epl 2 0", " eclipse public licen"),
    ("cddl-1", "common development and distribution licen[cs]e", "cddl 1 [01]", " common development and distribution licen"),
    ("cpl-1", "common public licen[cs]e", "cpl 1 0", " common public licen"),
    ("eupl-1.2", "european union public licen[cs]e", "eupl 1 [12]", " european union public licen"),
    ("cecill", "cecill( [abc2])? (free software )?licen[cs]e", "cecill 2 [01]", " cecill"),
    ("artistic-1", "(original artistic licen[cs]e|artistic licen[cs]e( version)? 1 0)", "artistic 1 0", " artistic licen"),
    ("artistic-2", "artistic licen[cs]e( version)? 2( 0)?", "artistic 2 0", " artistic licen"),
    ("zlib", "(zlib( libpng)?|libpng) licen[cs]e", "zlib", "lib"),
    ("boost-1", "boost software licen[cs]e", "bsl 1 0", " boost software licen"),
    ("busl-1.1", "business source licen[cs]e", "busl 1 1", " business source licen"),
    ("sspl-1", "server side public licen[cs]e", "sspl 1 0", " server side public licen"),
    ("elastic-2", "elastic licen[cs]e", "elastic 2 0", " elastic licen"),
    ("unlicense", "the unlicen[cs]e", "unlicen[cs]e", " the unlicen"),
    ("wtfpl", "do what the fuck you want to public licen[cs]e", "wtfpl", " you want to public licen"),
    ("psf-2", "python software foundation licen[cs]e", "psf 2 0", " python software foundation licen"),
    ("php-3", "php licen[cs]e", "php 3 0", " php licen"),
    ("ruby", "ruby licen[cs]e", "ruby", " ruby licen"),
    ("postgresql", "postgresql licen[cs]e", "postgresql", " postgresql licen"),
    ("openssl", "openssl licen[cs]e", "openssl", " openssl licen"),
    ("ofl-1.1", "(sil )?open font licen[cs]e", "ofl 1 1", " open font licen"),
    ("odbl-1", "open (data commons open )?database licen[cs]e", "odbl 1 0", " database licen"),
    ("odc-by-1", "open data commons attribution licen[cs]e", "odc by 1 0", " open data commons attribution licen"),
    ("ms-pl", "microsoft public licen[cs]e", "ms pl", " microsoft public licen"),
    ("ms-rl", "microsoft reciprocal licen[cs]e", "ms rl", " microsoft reciprocal licen"),
    ("upl-1", "universal permissive licen[cs]e", "upl 1 0", " universal permissive licen"),
    ("ncsa", "(university of illinois )?ncsa open source licen[cs]e", "ncsa", " ncsa open source licen"),
    ("afl-3", "academic free licen[cs]e", "afl 3 0", " academic free licen"),
    ("osl-3", "open software licen[cs]e", "osl 3 0", " open software licen"),
    ("cc0", "(cc0|creative commons zero)( 1 0)?( universal)?", "cc0 1 0", "c"),
    ("cc-by", "(cc by|creative commons attribution)( [1-4] [05])?( international| unported)?( licen[cs]e)?", "cc by [1-4] [05]", "c"),
    ("cc-by-sa", "(cc by sa|creative commons attribution share ?alike)( [1-4] [05])?", "cc by sa [1-4] [05]", "c"),
    ("cc-by-nd", "(cc by nd|creative commons attribution no ?deriv(ative)?s)( [1-4] [05])?", "cc by nd [1-4] [05]", "c"),
    ("cc-by-nc", "(cc by nc|creative commons attribution non ?commercial)( [1-4] [05])?", "cc by nc [1-4] [05]", "c"),
    ("cc-by-nc-sa", "(cc by nc sa|creative commons attribution non ?commercial share ?alike)( [1-4] [05])?", "cc by nc sa [1-4] [05]", "c"),
    ("cc-by-nc-nd", "(cc by nc nd|creative commons attribution non ?commercial no ?deriv(ative)?s)( [1-4] [05])?", "cc by nc nd [1-4] [05]", "c"),
]
# The ways a licence is referred to: pattern around its name or identifier, a keyword of it, how sure it is, and priority.
FORMS = [
    ("(licen[cs]ed|released|distributed|available|published|provided|made available) under (the )?(terms of )?(the )?{name}", " under ", 1.0, 4),
    ("spdx licen[cs]e identifier {id}", " spdx licen", 1.0, 3),
    ("(opensource org licen[cs]es|spdx org licen[cs]es) {id}", " org licen", 0.9, 2),
    ("licen[cs]e {id}", " licen", 0.7, 1),
    ("{name}", "", 0.6, 0),
]
# Wording of licence texts and usual short notices: label, keyword or keywords, pattern.
WORDINGS = [
    ("mit", "permission is hereby granted", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("mit", "the above copyright notice and this permission notice", "the above copyright notice and this permission notice (including the next paragraph )?shall be included in all copies or substantial portions of the software"),
    ("mit", (" mit ", " under "), "(licen[cs]ed|released|distributed|available) under (the )?(terms of )?(the )?mit"),
    ("mit", (" expat ", " under "), "(licen[cs]ed|released|distributed|available) under (the )?(terms of )?(the )?expat"),
    ("bsd", "redistribution and use in source and binary forms", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("bsd-3", "endorse or promote products derived from this software", "neither the names? of .{1,200}? may be used to endorse or promote products derived from this software"),
    ("bsd-4", "all advertising materials mentioning", "all advertising materials mentioning features or use of this software must display the following acknowledge?ment"),
    ("bsd", "bsd", "bsd( style)? licen[cs]ed?"),
    ("bsd", "bsd", "(licen[cs]ed|released|distributed|available) under (the )?(terms of )?(the |an? )?bsd"),
    ("isc", "permission to use copy modify and", "permission to use copy modify and( or)? distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice"),
    ("0bsd", "permission to use copy modify and", "permission to use copy modify and( or)? distribute this software for any purpose with or without fee is hereby granted(?! provided)"),
    ("unlicense", "free and unencumbered software", "this is free and unencumbered software released into the public domain"),
    ("unlicense", "anyone is free to copy modify", "anyone is free to copy modify publish use compile sell or distribute this software"),
    ("zlib", "the origin of this software must not be misrepresented", "the origin of this software must not be misrepresented"),
    ("zlib", "altered source versions must be plainly marked", "altered source versions must be plainly marked as such"),
    ("boost-1", "permission is hereby granted", "permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation"),
    ("ncsa", "deal with the software without restriction", "deal with the software without restriction"),
    ("postgresql", "without a written agreement", "permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement is hereby granted"),
    ("ofl-1.1", "font software", "permission is hereby granted free of charge to any person obtaining a copy of the font software"),
    ("wtfpl", "you just do what the fuck", "you just do what the fuck you want to"),
    ("public-domain", "public domain", "(placed|released|dedicated|is) (in|into|to) the public domain"),
    ("apache-2", "apache", "(apache 2( 0)? licen[cs]ed?|(licen[cs]ed|released|distributed|available) under (the )?(terms of )?(the )?apache 2( 0)?)"),
    ("apache-2", "apache", "(apache2|apachev2|asl ?2( 0)?)"),
    ("apache", "apache", "apache (software )?licen[cs]ed?"),
    ("apache-2", "grant of copyright license", "grant of copyright license subject to the terms and conditions of this license each contributor hereby grants to you"),
    ("gpl", "general public licen", "gnu general public licen[cs]e"),
    ("lgpl", "general public licen", "gnu (lesser|library) general public licen[cs]e"),
    ("agpl", "general public licen", "gnu affero general public licen[cs]e"),
    *[(f"{name}{dash}", name, f"(gnu )?{name} ?(version |v)?{version}( 0)?( only| or later)?")
      for name, dash, version in (("gpl", "-1", "1"), ("gpl", "-2", "2"), ("gpl", "-3", "3"), ("lgpl", "-3", "3"), ("agpl", "-3", "3"))],
    ("lgpl-2.1", "lgpl", "(gnu )?lgpl ?(version |v)?2 1( only| or later)?"),
    ("lgpl-2.0", "lgpl", "(gnu )?lgpl ?(version |v)?2( 0)?( only| or later)?(?! 1)"),
    *[(name, name, f"(gnu {name}|{name} licen[cs]ed?|(licen[cs]ed|released|distributed|available) under (the )?(terms of )?(the )?{name})") for name in ("gpl", "lgpl", "agpl")],
    ("gpl-2", "preamble the licenses for most software", "preamble the licenses for most software are designed to take away your freedom"),
    ("gpl-3", "free copyleft license for software", "the gnu general public license is a free copyleft license for software and other kinds of works"),
    ("mpl-2", " mpl", "mpl ?(version |v)?2( 0)?"),
    ("mpl", "mozilla public licen", "mozilla public licen[cs]e"),
    ("epl", "eclipse public licen", "eclipse public licen[cs]e"),
    ("apache-1.1", "developed by the apache software foundation", "this product includes software developed by the apache software foundation"),
    ("openssl", "openssl", "this product includes software developed by the openssl project"),
    ("php-3", "includes php", "this product includes php( software)?"),
    ("psf-2", "psf hereby grants", "psf hereby grants licensee a nonexclusive royalty free world ?wide licen[cs]e"),
    ("hpnd", "this software and its documentation for any purpose", "permission to use copy modify distribute and sell this software and its documentation for any purpose is hereby granted without fee"),
    ("cc0", "waives abandons and surrenders", "affirmer hereby overtly fully permanently irrevocably and unconditionally waives abandons and surrenders"),
]
# Every name or form of a licence holds one of these.
LICENSE_KEYWORDS = ["licen", "cc by", "cc0", "creative commons"]


def together(keywords: str | tuple[str, ...]) -> tuple[str, ...]:
    return (keywords,) if isinstance(keywords, str) else keywords


def rules() -> Column:
    """Every form of every licence, and the wordings, as one constant array.

    A pattern is tried on texts that hold all its ``keywords``. An identifier is its own keyword, up
    to its first choice of characters.
    """
    rows = [
        {
            "label": label, "keywords": [keyword if "{name}" in form else f" {short.split('[')[0]}", around], "sure": sure, "priority": priority,
            "pattern": f" {form.format(name=f'({name})', id=f'({short})')}(?= )",
        }
        for label, name, short, keyword in LICENSES
        for form, around, sure, priority in FORMS
    ]
    rows += [{"label": label, "keywords": together(keywords), "sure": 0.9, "priority": 0, "pattern": f" ({words})(?= )"} for label, keywords, words in WORDINGS]
    schema = "array<struct<label:string,keywords:array<string>,pattern:string,sure:double,priority:int>>"
    return F.from_json(F.lit(json.dumps(rows)), schema)


def tried(text: Column) -> Column:
    """The rules whose keywords a text holds."""
    return F.filter(rules(), lambda r: F.forall(r["keywords"], lambda k: F.contains(text, k)))


def may_match(text: Column) -> Column:
    """False only for texts that hold no rule's keywords; takes fewer searches than ``tried``."""
    wanted = {(k,) for k in LICENSE_KEYWORDS} | {together(k) for _, k, _ in WORDINGS}
    # What holds a longer keyword holds those within it.
    least = [w for w in wanted if not any(o != w and all(any(part in k for k in w) for part in o) for o in wanted)]
    return reduce(or_, (reduce(and_, (F.contains(text, F.lit(k)) for k in w)) for w in sorted(least)))


def words_only(text: Column) -> Column:
    """The lower-case words of a text, each after one space, with a space at the end."""
    return F.concat(F.lit(" "), F.regexp_replace(F.lower(text), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " "), F.lit(" "))


def spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def places(text: Column, pattern: Column) -> Column:
    """First and last word (exclusive) of every match of a pattern that starts at a space."""
    pairs = F.filter(F.arrays_zip(F.split(text, pattern), F.regexp_extract_all(text, pattern, F.lit(0))), lambda p: p["1"].isNotNull())

    def placed(matched: Column) -> Column:
        before = before_each(F.transform(matched, lambda p: spaces(p["0"]) + spaces(p["1"])), add, F.lit(0))

        def place(pair: Column, at: Column) -> Column:
            first = at + spaces(pair["0"])
            return F.struct(first.alias("first"), (first + spaces(pair["1"])).alias("last"))

        return F.zip_with(matched, before, place)

    return once(pairs, placed)


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Add ``n_words``, ``phrases`` and ``licenses`` to every document.

    ``phrases`` are the places of the fixed phrases as ``(first, last, label)`` in words from
    0, ``last`` exclusive. ``licenses`` are the detections left after suppression, as
    ``(first, last, label, sure)``. Null texts have no words. Columns of these names are replaced.
    """
    own = ["n_words", "phrases", "licenses"]
    # Runs of separators at either end would leave double spaces, which hold no word.
    plain = F.regexp_replace(words_only(F.coalesce("text", F.lit(""))), "^ +| +$", " ")
    out = docs.drop(*own).withColumn("_plain", plain)
    text = F.col("_plain")

    def phrase(words: str, label: str) -> Column:
        spot = places(text, F.lit(f" {words}(?= )"))
        labelled = F.transform(spot, lambda p: F.struct(p["first"].alias("first"), p["last"].alias("last"), F.lit(label).alias("label")))
        return F.when(F.contains(text, F.lit(f" {words} ")), labelled).otherwise(F.array().cast("array<struct<first:int,last:int,label:string>>"))

    def detect(rule: Column) -> Column:
        return F.transform(
            places(text, rule["pattern"]),
            lambda p: F.struct(
                p["first"].alias("first"), (-p["last"]).alias("end"), (-rule["priority"]).alias("order"),
                rule["label"].alias("label"), rule["sure"].alias("sure"),
            ),
        )

    # Sorted by start, the longest first, a detection lies inside another exactly if an
    # earlier one reaches as far.
    def keep_outer(found: Column) -> Column:
        reach = before_each(F.transform(found, lambda d: -d["end"]), F.greatest, F.lit(0))
        outer = F.filter(F.arrays_zip(found.alias("found"), reach.alias("reach")), lambda d: -d["found"]["end"] > d["reach"])
        return F.transform(outer, lambda d: F.struct(
            d["found"]["first"].alias("first"), (-d["found"]["end"]).alias("last"), d["found"]["label"].alias("label"), d["found"]["sure"].alias("sure")
        ))

    none = F.array().cast("array<struct<first:int,last:int,label:string,sure:double>>")
    detections = F.array_sort(F.flatten(F.transform(tried(text), detect)))
    kept = once(detections, keep_outer)
    return out.select(
        "*", F.greatest(spaces(text) - 1, F.lit(0)).cast("bigint").alias("n_words"),
        F.concat(*[phrase(words, label) for words, label in PHRASES.items()]).alias("phrases"),
        F.when(may_match(text), kept).otherwise(none).alias("licenses"),
    ).drop("_plain")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence labels of every stored document, with the places of the fixed phrases."""
    labels = lambda *found: F.array_join(F.array_sort(F.array_distinct(F.concat(*[F.transform(f, lambda d: d["label"]) for f in found]))), ",")
    starts = F.transform("phrases", lambda p: p["first"].cast("bigint"))
    score = F.greatest(
        F.when(F.size("phrases") > 0, 1.0).otherwise(0.0), F.coalesce(F.array_max(F.transform("licenses", lambda d: d["sure"])), F.lit(0.0))
    )
    return scan_licenses(documents(spark, data_dir).select("doc_id", "text")).select(
        "doc_id", "n_words", F.size("phrases").cast("bigint").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), labels("phrases").alias("base_labels"), labels("phrases", "licenses").alias("labels"),
        score.alias("score"),
    )
