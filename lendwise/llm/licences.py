"""Licence notices recognised by their sentences.

Texts are cut into sentences, and these are normalised to plain words, so that
line ends, comment signs and punctuation inside them do not matter.  Names of
licences get one form, whatever their spelling.  A sentence gives an identifier
if it is one of the known sentences of licence texts, or if it names the
licence that something is under or is the licence's heading.  The identifiers
of a text, in its order, are matched against ordered rules: a longer or more
specific notice comes first and uses up its sentences.  SPDX lines name their
licences themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from lendwise.sources.tables import read_table

#: Sentences of licence texts in plain words, and their identifiers.  A name to be filled in reads "holder".
SENTENCES = [
    (
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
        "documentation files the software to deal in the software without restriction including without limitation the "
        "rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit "
        "persons to whom the software is furnished to do so subject to the following conditions",
        "mit-grant",
    ),
    (
        "the above copyright notice and this permission notice shall be included in all copies or substantial portions "
        "of the software",
        "mit-notice",
    ),
    (
        "the above copyright notice and this permission notice including the next paragraph shall be included in all "
        "copies or substantial portions of the software",
        "mit-notice",
    ),
    ("permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted", "isc-grant"),
    ("permission to use copy modify and distribute this software for any purpose with or without fee is hereby granted", "isc-grant"),
    ("redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer", "bsd-source"),
    ("redistribution of source code must retain the above copyright notice this list of conditions and the following disclaimer", "bsd-source"),
    (
        "redistributions in binary form must reproduce the above copyright notice this list of conditions and the "
        "following disclaimer in the documentation and or other materials provided with the distribution",
        "bsd-binary",
    ),
    (
        "redistribution in binary form must reproduce the above copyright notice this list of conditions and the "
        "following disclaimer in the documentation and or other materials provided with the distribution",
        "bsd-binary",
    ),
    ("the name of holder used to endorse or promote products derived from this software without", "bsd-names"),
    ("you may not use this file except in compliance with the license", "apache-use"),
    (
        "permission is granted to anyone to use this software for any purpose including commercial applications and to "
        "alter it and redistribute it freely",
        "zlib",
    ),
    (
        "permission is hereby granted free of charge to any person or organization obtaining a copy of the software and "
        "accompanying documentation covered by this license",
        "bsl-1.0",
    ),
    ("this is free and unencumbered software released into the public domain", "unlicense"),
    ("everyone is permitted to copy and distribute verbatim or modified copies of this license document", "wtfpl"),
    ("all rights reserved", "reserved"),
]

#: First words of a known sentence that it is looked up by, and those that show that it begins inside another one.
OPENING_WORDS, CUT_WORDS = 3, 5

#: A sentence without any of these, in lower case, gives no identifier.
TELLING = ("licen", "under", "subject to", "permi", "redistribution", "name", "software", "reserved")

#: Ends of sentences: a mark before white space, an empty line, or the line of a copyright notice.  "v. 2", "Inc. nor" and
#: "; either version 2" go on.
_ENDS = r"(?<!\bv|\binc|\bltd)[.:!?](?=\s|$)|;(?!\s*[^a-z0-9\s]*\s*either)|\n[^a-z0-9\n]*(?=\n)|\n(?=[^a-z0-9\n]*copyright\s+(?:\(c\)|©|[0-9]{4}))"

#: Spellings of licence names and what they become, in this order; a name's final form stands between number signs.
NAMES = [
    ("licence(d?)", "license$1"),
    ("([al]?gpl|mpl|epl)v?([1-3])", "$1 $2"),
    ("(?:gnu )?affero (?:gnu )?general public license(?: agpl)?", "agpl"),
    ("(?:gnu )?(?:lesser|library) general public license(?: lgpl)?", "lgpl"),
    ("(?:gnu )?general public license(?: gpl)?", "gpl"),
    ("gnu ([al]?gpl)", "$1"),
    ("mozilla public license(?: mpl)?", "mpl"),
    ("eclipse public license(?: epl)?", "epl"),
    ("(?:version|v) ?([1-4])", "$1"),
    ("([1-3](?: [01])?) of the ([al]?gpl|mpl|epl)", "$2 $1"),
    ("([al]?gpl) as published by the free software foundation(?: either)? ([1-3](?: [01])?) of the license", "$1 $2"),
    ("([al]?gpl|mpl|epl) ([1-3])(?! [01] )", "$1 $2 0"),
    ("([al]?gpl) ([1-3]) ([01])(?: or(?: at your option)?(?: any)? (?:later|newer|greater|above)| plus)", "#$1-$2.$3-or-later#"),
    ("([al]?gpl) ([1-3]) ([01])(?: only)?", "#$1-$2.$3-only#"),
    ("([al]?gpl)", "#$1#"),
    ("(mpl|epl) ([12]) ([01])", "#$1-$2.$3#"),
    ("apache (?:software )?(?:license )?2(?: 0)?", "#apache-2.0#"),
    ("(?:the )?(?:mit|expat)(?: x11)? license(?: mit)?|(?<=(?:under|under the|license|approved) )mit", "#mit#"),
    ("bsd (?:3|three) clause|(?:3|three) clause bsd|(?:new|modified|revised) bsd", "#bsd-3-clause#"),
    ("bsd (?:2|two) clause|(?:2|two) clause bsd|simplified bsd|freebsd license", "#bsd-2-clause#"),
    ("bsd (?:style|type|like) license|bsd license", "#bsd#"),
    ("(?:european union public license|eupl)(?: eupl)? 1 ([12])", "#eupl-1.$1#"),
    ("(?:the )?artistic(?: license)? ([12]) ?0", "#artistic-$1.0#"),
    ("wtfpl(?: 2(?: 0)?)?|do what the f[a-z]* you want to public license", "#wtfpl#"),
    ("isc license", "#isc#"),
    ("zlib(?: libpng)? license", "#zlib#"),
    ("boost software license(?: 1 0)?", "#bsl-1.0#"),
    ("(?:the )?unlicense", "#unlicense#"),
    ("creative commons(?: cc)?", "cc"),
    ("cc ?(?:0|zero)(?: 1 0)?(?: universal)?", "#cc0-1.0#"),
    ("cc attribution", "cc by"),
    ("cc by (?:nc|non ?commercial)", "cc by-nc"),
    ("cc (by|by-nc) (?:sa|share ?alike)", "cc $1-sa"),
    ("cc (by|by-nc) (?:nd|no ?deriv(?:ative)?s?)", "cc $1-nd"),
    ("cc (by[a-z-]*)(?: license)? ([1-4]) ([05])", "#cc-$1-$2.$3#"),
]

#: What comes before the name of a licence that applies, and is not just mentioned.
APPLIES = (
    "(?:(?:licensed|released|distributed|published|available|provided|covered|shared|offered|modify it|modify this program|"
    "dedicated to the public domain) under|subject to|license(?: is)?(?: osi approved)?) (?:either )?(?:of )?(?:an? |the )?"
    "(?:terms (?:and conditions )?of )?(?:either )?(?:an? |the )?"
)

#: What takes that back, up to two words before it.
DENIED = f" (?:not|never|cannot|n t|[a-z]+n t|no longer)(?: [a-z]+){{0,2}} {APPLIES}"

#: Licence and the identifiers that give it when they follow each other, in the order they are tried.
RULES = [
    ("BSD-3-Clause", ["bsd-source", "bsd-binary", "bsd-names"]),
    ("BSD-2-Clause", ["bsd-source", "bsd-binary"]),
    ("MIT", ["mit-grant", "mit-notice"]),
    ("Apache-2.0", ["apache-2.0", "apache-use"]),
    ("ISC", ["isc-grant"]),
    ("All-Rights-Reserved", ["reserved"]),
    # Without a version, any published one may be chosen.
    ("GPL-1.0-or-later", ["gpl"]),
    ("LGPL-2.0-or-later", ["lgpl"]),
    ("AGPL-3.0-or-later", ["agpl"]),
    # Which of the BSD licences is meant is left open.
    ("BSD", ["bsd"]),
]

#: Licences whose identifier is their name in lower case.
NAMED = [
    *("Apache-2.0 MIT BSD-3-Clause BSD-2-Clause ISC Zlib BSL-1.0 Unlicense MPL-2.0 MPL-1.1 MPL-1.0 EPL-2.0 EPL-1.0 CC0-1.0 "
      "EUPL-1.2 EUPL-1.1 Artistic-2.0 Artistic-1.0 WTFPL".split()),
    *(f"{name}-{end}" for name in "GPL-3.0 GPL-2.0 GPL-1.0 LGPL-3.0 LGPL-2.1 LGPL-2.0 AGPL-3.0 AGPL-1.0".split() for end in ("or-later", "only")),
    *(f"CC-BY{kind}-{version}" for kind in ("", "-SA", "-ND", "-NC", "-NC-SA", "-NC-ND") for version in ("4.0", "3.0", "2.5", "2.0", "1.0")),
]

_SPDX = r"SPDX-License-Identifier:[ \t]*(\(*[\w.+-]+\)*(?:[ \t]+(?:AND|OR|WITH)[ \t]+\(*[\w.+-]+\)*)*)"


def plain_words(text: Column) -> Column:
    """The words of a text in lower case, each between single spaces; a plus sign is a word."""
    words = F.regexp_replace(F.replace(F.lower(text), F.lit("+"), F.lit(" plus ")), r"[^a-z0-9]+", " ")
    return F.concat(F.lit(" "), F.trim(words), F.lit(" "))


def _opening(words: Column) -> Column:
    return F.substring_index(F.trim(words), " ", OPENING_WORDS)


def _fragments(text: Column, telling: bool) -> Column:
    """Sentences of a text in plain words; one that begins inside another, after a line without a mark, stands alone."""
    sentences = F.split(F.lower(text), _ENDS)
    if telling:
        sentences = F.filter(sentences, lambda x: x.rlike("|".join(word.replace(" ", r"\s[^a-z0-9]*") for word in TELLING)))
    named = lambda x: F.regexp_replace(plain_words(x), " the names? of (?:[a-z0-9]+ ){1,25}?used to", " the name of holder used to")
    openings = "|".join(sorted({" ".join(sentence.split()[:CUT_WORDS]) for sentence, _ in SENTENCES}))
    cut = lambda x: F.split(F.regexp_replace(named(x), f" (?=(?:{openings}) )", " \n "), "\n")
    return F.flatten(F.transform(sentences, cut))


def _licences_named(words: Column) -> Column:
    """Names, in their final form, of the licences that a sentence says something is under, or that it is the heading of."""
    for spelling, name in NAMES:
        words = F.regexp_replace(words, f"(?<= )(?:{spelling})(?= )", name)
    words = F.regexp_replace(words, "^ (?:the )?#([^# ]+)#(?: license)?(?: [0-9]{1,2})?(?: [a-z]+ [0-9]{4})? $", " @$1@ ")
    words = F.regexp_replace(words, DENIED, " denied ")
    words = F.regexp_replace(words, f" {APPLIES}#([^# ]+)#", " @$1@")
    for _ in range(2):  # "under the first, the second or the third"
        words = F.regexp_replace(words, "@( license)?(?: or| and)?(?: under)?(?: an?| the)? #([^# ]+)#", "@ @$2@")
    return F.regexp_extract_all(words, F.lit("@([^@ ]+)@"), F.lit(1))


def _spdx_names(text: Column) -> Column:
    """Licences in the SPDX lines of a text, without exceptions, and old GNU names in their present form."""
    lines = F.array_join(F.regexp_extract_all(text, F.lit(_SPDX), F.lit(1)), " AND ")
    names = F.split(F.regexp_replace(lines, r"[ \t]+WITH[ \t]+[\w.+-]+|[()]", ""), r"[ \t]+(?:AND|OR)[ \t]+")
    present = lambda x: F.regexp_replace(F.regexp_replace(F.regexp_replace(x, r"[.-]+$", ""), r"^([AL]?GPL-[\d.]+)\+$", "$1-or-later"), r"^([AL]?GPL-[\d.]+)$", "$1-only")
    return F.filter(F.transform(names, present), lambda x: x != "")


def _rules_applied(sequence: Column) -> Column:
    """Licences of a sequence of identifiers, each between spaces."""
    for licence, identifiers in RULES:
        sequence = F.replace(sequence, F.lit("".join(f" {i} " for i in identifiers)), F.lit(f" ={licence} "))
    names = {name.lower(): name for name in NAMED} | {f"={licence}": licence for licence, _ in RULES}
    known = F.create_map(*[F.lit(x) for pair in names.items() for x in pair])
    found = F.transform(F.split(F.trim(sequence), " +"), lambda x: F.element_at(known, x))
    order = dict.fromkeys([*(licence for licence, _ in RULES if licence != "All-Rights-Reserved"), *NAMED, "All-Rights-Reserved"])
    return F.array_intersect(F.array(*map(F.lit, order)), found)


def licence_notices(docs: DataFrame, telling: bool = True) -> DataFrame:
    """Licences found in the texts of ``docs`` (``doc_id`` and ``text``).

    Returns one row per text with known licence sentences or SPDX lines:
    ``doc_id``, ``licences`` in the order of the rules, then those of SPDX lines,
    and ``sentences``, the identifiers in the order of the text.  ``licences`` is
    empty where no rule fits what was found.  Null and empty texts have none;
    equal rows give one row.

    Sentences without any word of ``TELLING`` are passed over, which changes no
    result; ``telling`` set to false looks at all.
    """
    text = F.col("text")
    rows = docs.select(
        "doc_id", F.xxhash64("text").alias("text_hash"), _spdx_names(text).alias("spdx"), F.posexplode_outer(_fragments(text, telling)).alias("at", "words")
    )
    known = docs.sparkSession.createDataFrame(SENTENCES, "sentence string, identifier string")
    known = known.withColumn("opening", _opening(F.col("sentence")))
    same = (_opening(F.col("words")) == F.col("opening")) & F.startswith("words", F.concat(F.lit(" "), "sentence", F.lit(" ")))
    found = rows.join(F.broadcast(known), same, "left")
    found = found.withColumn("found", F.concat(F.array_compact(F.array("identifier")), F.coalesce(_licences_named(F.col("words")), F.array().cast("array<string>"))))
    found = found.where("size(found) > 0 OR size(spdx) > 0")
    # Repeated rows have equal entries, of which a set keeps one.
    in_order = F.array_sort(F.collect_set(F.struct("at", "found")))
    texts = found.groupBy("doc_id", "text_hash", "spdx").agg(F.flatten(F.transform(in_order, lambda x: x["found"])).alias("sentences"))
    sequence = F.concat(F.lit(" "), F.array_join("sentences", "  "), F.lit(" "))
    return texts.select("doc_id", F.array_union(_rules_applied(sequence), "spdx").alias("licences"), "sentences")


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with licence notices, and which licences these name."""
    return licence_notices(read_table(spark, folder, "documents").select("doc_id", "text"))
