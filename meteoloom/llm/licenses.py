"""Find licence statements with ordered signature rules, in Spark expressions alone.

A text becomes lower-case words with their numbers ("12:mit 13:license"), so a
rule's matches carry their word positions. Rules are regular expressions over
words; each has a keyword the text must hold before the expression runs, and a
priority: identifier tags come before grants and the clauses of a licence's own
text, and those before bare names. A
match inside another match of the same or a higher priority is dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Phrases that always count, and their labels.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}

#: Label, keyword, and name as an expression over words.
NAMES = [
    ("gpl-2.0", "general", r"gnu general public license( as published by the free software foundation)?( either)? (version |v)2( 0)?"),
    ("gpl-3.0", "general", r"gnu general public license( as published by the free software foundation)?( either)? (version |v)3( 0)?"),
    ("gpl", "gpl", r"(gnu )?gpl(v[123])?( license)?"), ("gpl", "gnu", r"gnu public license"),
    ("lgpl-2.1", "lesser", r"gnu lesser general public license (version |v)2 1"),
    ("lgpl-3.0", "lesser", r"gnu lesser general public license (version |v)3( 0)?"),
    ("lgpl", "lesser", r"gnu lesser general public license"), ("lgpl", "lgpl", r"(gnu )?lgpl(v[23])?( license)?"),
    ("lgpl-2.0", "library", r"gnu library general public license"),
    ("agpl-3.0", "affero", r"gnu affero general public license( version 3)?"), ("agpl", "agpl", r"(gnu )?agpl(v3)?( license)?"),
    ("gfdl", "documentation", r"gnu free documentation license"),
    ("apache-2.0", "apache", r"apache (software )?license (version )?2( 0)?"), ("apache-1.1", "apache", r"apache (software )?license (version )?1 1"),
    ("apache", "apache", r"apache software license"), ("mit", "mit license", r"mit license"), ("mit", "expat", r"expat license"),
    ("mit-0", "attribution", r"mit no attribution license"), ("x11", "x11", r"x11 license"),
    ("bsd-2-clause", "bsd", r"(simplified bsd|bsd 2 clause|2 clause bsd|freebsd) license"),
    ("bsd-3-clause", "bsd", r"(new bsd|modified bsd|revised bsd|bsd 3 clause|3 clause bsd) license"),
    ("bsd-4-clause", "bsd", r"(original bsd|bsd 4 clause|4 clause bsd) license"), ("bsd", "bsd", r"bsd( style)? license"),
    ("0bsd", "bsd", r"(zero clause bsd|0bsd) license"), ("isc", "isc license", r"isc license"),
    ("mpl-1.1", "mozilla", r"mozilla public license (version |v )?1 1"), ("mpl-2.0", "mozilla", r"mozilla public license (version |v )?2 0"),
    ("mpl", "mozilla", r"mozilla public license"), ("epl-1.0", "eclipse", r"eclipse public license (version |v )?1 0"),
    ("epl-2.0", "eclipse", r"eclipse public license (version |v )?2 0"), ("epl", "eclipse", r"eclipse public license"),
    ("cddl", "distribution", r"common development and distribution license( version 1 [01])?"), ("cpl", "common public", r"common public license"),
    ("eupl", "european", r"european union public licen[cs]e"), ("artistic-2.0", "artistic", r"artistic license 2 0"),
    ("artistic", "artistic", r"(perl )?artistic license"), ("bsl-1.0", "boost", r"boost software license( version 1 0)?"),
    ("zlib", "zlib", r"zlib( libpng)? license"), ("libpng", "libpng", r"libpng license"), ("openssl", "openssl", r"openssl license"),
    ("python-2.0", "python", r"python( software foundation)? license"), ("php", "php license", r"php license"), ("ruby", "ruby license", r"ruby license"),
    ("postgresql", "postgresql", r"postgresql license"), ("ofl-1.1", "font", r"(sil )?open font license"),
    ("odbl", "database", r"open database license"), ("odc-by", "commons", r"open data commons attribution license"),
    ("unlicense", "unlicense", r"unlicense"), ("wtfpl", "fuck", r"do what the fuck you want to public license"),
    ("ms-pl", "microsoft", r"microsoft public license"), ("ms-rl", "microsoft", r"microsoft reciprocal license"),
    ("osl-3.0", "open software", r"open software license"), ("afl-3.0", "academic", r"academic free license"),
    ("upl-1.0", "permissive", r"universal permissive license"), ("ncsa", "illinois", r"university of illinois( ncsa)? open source license"),
    ("bsl-1.1", "business", r"business source license"), ("sspl", "server side", r"server side public license"),
    ("cc0", "cc0", r"cc0( 1 0)?( universal)?"), ("public-domain", "domain", r"public domain"),
    ("cc-by-sa", "sharealike", r"creative commons attribution sharealike( [1-4] [05])?"),
    ("cc-by-nc", "noncommercial", r"creative commons attribution noncommercial( [1-4] [05])?"),
    ("cc-by-nd", "noderivatives", r"creative commons attribution noderivatives( [1-4] [05])?"),
    ("cc-by-nc-sa", "noncommercial", r"creative commons attribution noncommercial sharealike( [1-4] [05])?"),
    ("cc-by", "attribution", r"creative commons attribution( [1-4] [05])?"),
    ("cc-by-sa", "cc by sa", r"cc by sa( [1-4] [05])?"), ("cc-by-nc-sa", "cc by nc sa", r"cc by nc sa( [1-4] [05])?"),
    ("cc-by-nc", "cc by nc", r"cc by nc( [1-4] [05])?"), ("cc-by-nd", "cc by nd", r"cc by nd( [1-4] [05])?"),
]

_MIT_GRANT = (
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"
    "( the software)? to deal in the software without restriction"
)
_MIT_DISCLAIMER = (
    "the software is provided as is without warranty of any kind express or implied including but not limited to the warranties of "
    "merchantability fitness for a particular purpose and noninfringement in no event shall the authors or copyright holders be liable"
)
_MIT_RIGHTS = (
    " including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software "
    "and to permit persons to whom the software is furnished to do so "
)
_ISC_GRANT = "permission to use copy modify and( or)? distribute this software for any purpose with or without fee is hereby granted"
_BSD_BINARY = (
    "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer "
    "in the documentation and or other materials provided with the distribution"
)

#: Label, keyword, and wording of a licence's own text: its grants, conditions and disclaimers.
CLAUSES = [
    ("mit", "hereby granted", _MIT_GRANT), ("mit", "noninfringement", _MIT_DISCLAIMER),
    ("mit", "this permission notice", "the above copyright notice and this permission notice( including the next paragraph)? shall be included in all copies or substantial portions of the software"),
    ("mit-0", "hereby granted", _MIT_GRANT + _MIT_RIGHTS + _MIT_DISCLAIMER),
    ("x11", "x consortium", "the name of the x consortium shall not be used in advertising or otherwise to promote the sale use or other dealings in this software"),
    ("ncsa", "hereby granted", _MIT_GRANT.replace("deal in", "deal with")),
    ("isc", "hereby granted", _ISC_GRANT + " provided that the above copyright notice and this permission notice appear in all copies"),
    ("0bsd", "hereby granted", _ISC_GRANT + " the software is provided as is"),
    ("hpnd", "hereby granted", "permission to use copy modify( and)? distribute( and sell)? this software and its documentation for any purpose( and)?( is hereby granted)? without fee( is hereby granted)? provided that"),
    ("postgresql", "hereby granted", "permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement is hereby granted"),
    ("bsl-1.0", "hereby granted", "permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation covered by this license"),
    ("ofl-1.1", "font software", "permission is hereby granted free of charge to any person obtaining a copy of the font software"),
    ("bsd", "redistribution and use", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("bsd", "express or implied warranties", r"this software is provided by the \S+( \S+){0,11} as is and any express or implied warranties including but not limited to the implied warranties of merchantability"),
    ("bsd-2-clause", "redistributions in binary", _BSD_BINARY + " this software is provided by"),
    ("bsd-3-clause", "endorse or promote", r"the names? \S+( \S+){0,15} may( not)? be used to endorse or promote products derived from this software without specific prior written permission"),
    ("bsd-4-clause", "advertising materials", "all advertising materials mentioning features or use of this software must display the following acknowledge?ment"),
    ("zlib", "authors be held liable", "this software is provided as is without any express or implied warranty in no event will the authors? be held liable for any damages arising from the use of this software"),
    ("zlib", "altered source", "altered source versions must be plainly marked as such and must not be misrepresented as being the original software"),
    ("apache-2.0", "irrevocable", "each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable copyright license"),
    ("apache-2.0", "required by applicable law", "unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis"),
    ("gpl-2.0", "verbatim copies", "you may copy and distribute verbatim copies of the program s source code as you receive it"),
    ("gpl-3.0", "free copyleft", "gnu general public license is a free copyleft license for software and other kinds of works"),
    ("agpl-3.0", "free copyleft", "gnu affero general public license is a free copyleft license for software and other kinds of works"),
    ("lgpl", "verbatim copies", "you may copy and distribute verbatim copies of the library s complete source code as you receive it"),
    ("mpl-1.1", "covered code", "covered code is provided under this license on an as is basis without warranty of any kind"),
    ("mpl-2.0", "covered software", "covered software is provided under this license on an as is basis without warranty of any kind either expressed implied or statutory"),
    ("artistic", "artistic control", "the intent of this document is to state the conditions under which a package may be copied such that the copyright holder maintains some semblance of artistic control"),
    ("unlicense", "unencumbered", "this is free and unencumbered software released into the public domain"),
    ("cc0", "affirmer", "affirmer hereby overtly fully permanently irrevocably and unconditionally waives abandons and surrenders"),
    ("openssl", "openssl toolkit", "this product includes software developed by the openssl project for use in the openssl toolkit"),
]
CLAUSE_LEVEL = 1

#: How a name appears: the words before and after it, from the highest priority to the lowest.
FORMS = [
    ("spdx license identifier ", ""),
    ("(licensed|released|distributed|published|available|provided) under( the)?( terms of)?( the)? ", ""),
    ("", ""),
    ("(see|read) the ", "( file)? for (more )?details"),
]
STRENGTH = [1.0, 0.9, 0.5, 0.7]

_SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def _numbered(words: str) -> str:
    """The expression over numbered words: each space is followed by the next word's number."""
    return r"\d+:" + words.replace(" ", r" \d+:") + "(?= |$)"


def rules() -> list[tuple[str, str, str, int]]:
    """Label, keyword, expression and priority of every rule."""
    tags = [(label, "spdx", FORMS[0][0] + label.replace("-", " ").replace(".", " ") + "( only| or later)?", 0) for label in dict(n[:2] for n in NAMES)]
    clauses = [(*clause, CLAUSE_LEVEL) for clause in CLAUSES]
    named = [(label, keyword, before + name + after, level) for level, (before, after) in enumerate(FORMS) if level for label, keyword, name in NAMES]
    return [(label, keyword, _numbered(words), level) for label, keyword, words, level in tags + clauses + named]


def gate() -> str:
    """Expression that finds some rule's keyword or fixed phrase; no other text can hold a statement."""
    return "|".join(sorted({keyword for _, keyword, _, _ in rules()} | set(PHRASES)))


def _kept(matches: Column) -> Column:
    """Labels and best strength of the matches that lie in no earlier match of their own or a higher priority."""
    levels = range(len(FORMS))
    start = F.struct(
        *(F.lit(-1).alias(f"end{i}") for i in levels), F.array().cast("array<string>").alias("labels"), F.lit(0.0).alias("score")
    )

    def step(state: Column, match: Column) -> Column:
        end, level = -match["back"], match["level"]
        inside = F.lit(False)
        for i in levels:
            inside = inside | ((level >= i) & (state[f"end{i}"] >= end))
        strength = F.element_at(F.array(*map(F.lit, STRENGTH)), level + 1)
        return F.struct(
            *(F.when(level == i, F.greatest(state[f"end{i}"], end)).otherwise(state[f"end{i}"]).alias(f"end{i}") for i in levels),
            F.when(inside, state["labels"]).otherwise(F.array_union(state["labels"], F.array(match["label"]))).alias("labels"),
            F.when(inside, state["score"]).otherwise(F.greatest(state["score"], strength)).alias("score"),
        )

    return F.aggregate(F.array_sort(matches), start, step)


def license_statements(docs: DataFrame) -> DataFrame:
    """One row per document: word count, places of the fixed phrases, and the labels and score of all statements.

    Null and wordless texts have no words and no labels, and score 0.
    """
    table = F.array(*(F.struct(F.lit(a).alias("label"), F.lit(k).alias("keyword"), F.lit(p).alias("pattern"), F.lit(n).alias("level")) for a, k, p, n in rules()))
    phrase = r"(\d+):(?:" + "|".join(_numbered(p)[4:-7] for p in PHRASES) + ")(?= |$)"

    def matches(rule: Column) -> Column:
        return F.transform(F.regexp_extract_all("numbered", rule["pattern"], F.lit(0)), lambda m: F.struct(
            F.substring_index(m, ":", 1).cast("int").alias("start"),
            (-F.substring_index(F.element_at(F.split(m, " "), -1), ":", 1).cast("int") - 1).alias("back"),
            rule["level"].alias("level"), rule["label"].alias("label"),
        ))

    words = docs.select("doc_id", F.lower(F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), _SEPARATORS, " "))).alias("words"))
    numbered = words.select(
        "doc_id", F.when(F.col("words") == "", 0).otherwise(F.size(F.split("words", " "))).cast("long").alias("n_words"),
        F.when(F.col("words").rlike(gate()), F.col("words")).alias("words"),
    ).withColumn("numbered", F.array_join(F.transform(F.split("words", " "), lambda w, i: F.concat(i.cast("string"), F.lit(":"), w)), " "))
    found = numbered.select(
        "doc_id", "n_words",
        F.transform(F.regexp_extract_all("numbered", F.lit(phrase), F.lit(1)), lambda n: n.cast("long")).alias("places"),
        F.array_compact(F.array(*(F.when(F.concat(F.lit(" "), "words", F.lit(" ")).contains(f" {p} "), F.lit(a)) for p, a in PHRASES.items()))).alias("phrases"),
        _kept(F.flatten(F.transform(F.filter(table, lambda r: F.col("words").contains(r["keyword"])), matches))).alias("kept"),
    )
    none = F.array().cast("array<string>")
    return found.select(
        "doc_id", "n_words", F.coalesce(F.size("places"), F.lit(0)).cast("long").alias("n_base"),
        F.array_min("places").alias("first_word"), F.array_max("places").alias("last_word"),
        F.array_sort(F.array_distinct("phrases")).alias("base_labels"),
        F.array_sort(F.array_union("phrases", F.coalesce("kept.labels", none))).alias("labels"),
        F.greatest(F.coalesce("kept.score", F.lit(0.0)), F.when(F.size("phrases") > 0, 0.5).otherwise(0.0)).alias("score"),
    )
