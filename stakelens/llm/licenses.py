"""Find licence notices and identifier tags in texts, and what their licences ask for.

One Aho-Corasick automaton finds all phrases in the normalised words of a text.
Behind an identifier tag stands an expression such as ``(MIT OR GPL-2.0-only
WITH Classpath-exception-2.0) AND BSD-3-Clause``; a shunting-yard parser
evaluates it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stakelens.llm.arrow_batches import map_texts, read_table, texts_of
from stakelens.llm.importance import NORMAL

#: The names of the commonest licences, and their labels.
NAMES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
#: Further names, and opening words of licence texts.
NOTICES = {
    "affero general public license": "agpl",
    "boost software license": "bsl",
    "bsd license": "bsd",
    "creative commons attribution": "cc-by",
    "eclipse public license": "epl",
    "isc license": "isc",
    "lesser general public license": "lgpl",
    "mozilla public license": "mpl",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "redistribution and use in source and binary forms": "bsd",
    "this is free and unencumbered software released into the public domain": "unlicense",
}
#: The words of the tag before a licence expression.
TAG = "spdx license identifier"
#: How much a licence asks of those who reuse a text: 0 nothing, 1/4 a notice, 1/2 sharing changed files, 3/4 sharing
#: whole works; 1 more than that, or a licence not listed.
DUTIES = {
    "0bsd": 0, "cc0": 0, "unlicense": 0,
    "apache": 0.25, "bsd": 0.25, "bsl": 0.25, "cc-by": 0.25, "isc": 0.25, "mit": 0.25, "zlib": 0.25,
    "epl": 0.5, "lgpl": 0.5, "mpl": 0.5,
    "cc-by-sa": 0.75, "gpl": 0.75,
    "agpl": 1,
}
#: Operators by how closely they bind.
BINDING = {"or": 1, "and": 2, "with": 3}
_TOKEN = re.compile(rb"[^\S\n]*([()]|[A-Za-z0-9.+:-]*[A-Za-z0-9+])")


def family(identifier: str) -> str:
    """``gpl`` for ``GPL-3.0-or-later``: the identifier in lower case up to its version."""
    return re.split(r"-(?=\d)|\+$", identifier.lower())[0]


def _apply(operators: list[str], values: list[float]) -> None:
    operator, right, left = operators.pop(), values.pop(), values.pop()
    if operator == "with":  # an exception takes away one step of duties
        values.append(max(0.0, left - 0.25))
    else:
        values.append(min(left, right) if operator == "or" else max(left, right))


def evaluate(text: bytes, at: int = 0) -> tuple[list[str], float] | None:
    """Labels and duties of the licence expression that begins at ``at``; null if none does.

    ``or`` leaves the choice, so its lighter side counts; ``and`` takes the
    heavier one.  The expression ends with its line, or before the first token
    that does not fit; brackets left open are closed there.
    """
    labels, values, operators, wants_value = [], [], [], True
    while token := _TOKEN.match(text, at):
        word = token[1].decode()
        operator = word.lower() if word.lower() in BINDING else None
        if wants_value and word == "(":
            operators.append(word)
        elif wants_value and not operator and word != ")":
            if not (operators and operators[-1] == "with"):
                labels.append(family(word))
            values.append(DUTIES.get(family(word), 1.0))
            wants_value = False
        elif not wants_value and operator:
            while operators and BINDING.get(operators[-1], 0) >= BINDING[operator]:
                _apply(operators, values)
            operators.append(operator)
            wants_value = True
        elif not wants_value and word == ")" and "(" in operators:
            while operators[-1] != "(":
                _apply(operators, values)
            operators.pop()
        else:
            break
        at = token.end()
    while wants_value and operators:  # drop what still waits for its right side
        wants_value = operators.pop() == "("
    while operators:
        if operators[-1] == "(":
            operators.pop()
        else:
            _apply(operators, values)
    return (labels, float(values[-1])) if values else None


def phrase_finder(phrases: list[str]) -> ahocorasick.Automaton:
    finder = ahocorasick.Automaton()
    for phrase in phrases:
        finder.add_word(f" {phrase} ", (phrase.count(" ") + 1, phrase))
    finder.make_automaton()
    return finder


def places(finder: ahocorasick.Automaton, words: list[bytes]) -> Iterator[tuple[int, str]]:
    """(first word, phrase) of every place where a phrase's words stand consecutively."""
    line = f" {b' '.join(words).decode()} "
    word = last = 0
    for end, (count, phrase) in finder.iter(line):
        word += line.count(" ", last, end)
        last = end
        yield word - count, phrase


def find_licenses(documents: DataFrame, key: str = "doc_id", text: str = "text", phrases: dict[str, str] = NAMES | NOTICES) -> DataFrame:
    """Licence phrases and identifier tags of every text.

    Returns key, ``n_words``, ``places`` (an array of ``word``, the first one
    from 0, and ``phrase``), ``labels`` (distinct and sorted) and ``duties``, the
    heaviest that any notice or expression sets, 0 without any.  Words are runs
    of digits, letters and all characters outside ASCII, A-Z lower-cased.  Null
    and empty texts have no words; repeated rows stay.
    """
    def scan(batch):
        finder = phrase_finder([*phrases, TAG])
        counts, found, labels, duties = [], [], [], []
        for content in texts_of(batch):
            normal = content.translate(NORMAL)
            words = normal.split()
            hits = list(places(finder, words))
            sure = [(phrases[phrase], DUTIES.get(phrases[phrase], 1.0)) for _, phrase in hits if phrase != TAG]
            tags = [word + TAG.count(" ") for word, phrase in hits if phrase == TAG]
            ends = [word.end() for word in re.finditer(rb"[^ ]+", normal)] if tags else []
            for last in tags:
                if expression := evaluate(content, re.compile(rb"[^\S\n]*:?").match(content, ends[last]).end()):
                    sure += [(label, expression[1]) for label in expression[0]]
            counts.append(len(words))
            found.append([{"word": word, "phrase": phrase} for word, phrase in hits if phrase != TAG])
            labels.append(sorted({label for label, _ in sure}))
            duties.append(max((duty for _, duty in sure), default=0.0))
        return {"key": batch.column(0), "n_words": pa.array(counts, pa.int64()),
                "places": pa.array(found, pa.list_(pa.struct([("word", pa.int64()), ("phrase", pa.string())]))),
                "labels": pa.array(labels, pa.list_(pa.string())), "duties": pa.array(duties, pa.float64())}

    kind = documents.schema[key].dataType.simpleString()
    return map_texts(documents.select(F.col(key).alias("key"), F.col(text).alias("text")), scan,
                     f"key {kind}, n_words long, places array<struct<word long, phrase string>>, labels array<string>, duties double"
                     ).withColumnRenamed("key", key)


def scan_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences of all landed documents; the base columns count the names in ``NAMES`` only."""
    found = find_licenses(read_table(spark, tables_dir, "documents", "doc_id", "text"))
    label = F.create_map(*[F.lit(part) for pair in NAMES.items() for part in pair])
    base = F.filter("places", lambda place: place["phrase"].isin(*NAMES))
    joined = lambda values: F.array_join(F.array_sort(F.array_distinct(values)), ",")
    return found.withColumn("base", base).select(
        "doc_id", "n_words", F.size("base").cast("long").alias("n_base"), F.array_min("base.word").alias("first_word"),
        F.array_max("base.word").alias("last_word"), joined(F.transform("base.phrase", lambda phrase: label[phrase])).alias("base_labels"),
        joined(F.col("labels")).alias("labels"), F.col("duties").alias("score"))
