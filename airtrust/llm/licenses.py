"""Detect license notices by exact phrase matching and an exact set-similarity join with templates. Spark SQL only.

A text block matches a template if it contains a given fraction of the template's distinct tokens. Tokens are word
bigrams, so a notice's words scattered through ordinary prose do not match. Tokens are ordered by corpus frequency,
rarest first. A match must then contain one of the template's first few tokens (prefix filter), have enough tokens in
total (length filter), and have enough remaining after the first shared one (positional filter), as in Xiao, Wang, Lin
and Yu (2008). The filters produce no false negatives, and the remaining candidates are verified exactly.
"""

import re
from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_intersect,
    array_max,
    array_sort,
    array_union,
    arrays_overlap,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    expr,
    flatten,
    get,
    length,
    lit,
    lower,
    octet_length,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from airtrust.llm.columns import temp_column_name, expand_struct, join_lookup
from airtrust.llm.literals import constant_table
from airtrust.llm.words import WORD_PATTERN, lower_ascii, extract_words, text_or_empty
from airtrust.scale.joins import broadcast_if_small
from airtrust.scale.scratch import materialize

LICENSE_PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

# Distinctive sentences from common licenses and their standard notices, as (label, text) pairs.
LICENSE_TEMPLATES = (
    ("agpl", "GNU Affero General Public License"),
    ("all-rights-reserved", "All rights reserved."),
    ("apache", "Apache License, Version 2.0"),
    (
        "apache",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is "
        'distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.',
    ),
    ("apache", "SPDX-License-Identifier: Apache-2.0"),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met:",
    ),
    ("bsd", "SPDX-License-Identifier: BSD"),
    ("cc-by", "Creative Commons Attribution"),
    ("cc-by", "Licensed under CC BY"),
    ("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    ("cc-by-nc", "CC BY-NC"),
    ("cc-by-nd", "Creative Commons Attribution-NoDerivatives"),
    ("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    ("cc-by-sa", "CC BY-SA"),
    ("cc0", "CC0 1.0 Universal"),
    (
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation",
    ),
    ("gpl", "Licensed under the GNU GPL"),
    ("gpl", "SPDX-License-Identifier: GPL"),
    (
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
    ),
    ("lgpl", "GNU Lesser General Public License"),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction',
    ),
    ("mit", "Released under the MIT License"),
    ("mit", "SPDX-License-Identifier: MIT"),
    (
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
)

# A block ends at a blank line or at a line ending in sentence punctuation, so hard-wrapped notices are not split.
_BLOCK_END_PATTERN = r"\n(?:[ \t\r]*\n|(?<=[.!?]\n)|(?<=[.!?]\r\n))"
_LOWER_CASE_BIT = ord("a") ^ ord("A")


def _lower_word(word: Column) -> Column:
    """Lowercase A-Z. Nearly all words are ASCII, for which ``lower`` is many times faster than ``translate``."""
    return when(length(word) == octet_length(word), lower(word)).otherwise(
        lower_ascii(word)
    )


def _tokenize(
    texts: DataFrame,
    keys: Sequence[str],
    token_words: int,
    fingerprints: DataFrame | None = None,
) -> DataFrame:
    """Return one row per word of ``text`` with the ``keys`` and a ``token``, which is empty if too few words follow.

    The ``outline`` column is a case-insensitive fingerprint of the lengths and initials of a token's words. It is much
    cheaper to compute than the token, so if ``fingerprints`` is given, only tokens that match one of them are built.
    """
    exploded = texts.select(*keys, extract_words(col("text")).alias("words")).select(
        "*", posexplode("words")
    )
    words = [
        col("col"),
        *(get("words", col("pos") + offset) for offset in range(1, token_words)),
    ]
    features = [
        feature
        for word in words
        for feature in (octet_length(word), F.ascii(word).bitwiseOR(_LOWER_CASE_BIT))
    ]
    exploded = exploded.withColumn("outline", xxhash64(*features))
    exploded = (
        exploded
        if fingerprints is None
        else exploded.join(fingerprints, "outline", "left_semi")
    )
    suffix_parts = [part for word in words[1:] for part in (lit(" "), word)]
    tokens = exploded.select(
        *keys, "outline", coalesce(concat("col", *suffix_parts), lit("")).alias("token")
    )
    return tokens.withColumn("token", _lower_word(col("token")))


def _document_key_columns() -> dict[str, Column]:
    return {
        "doc": coalesce(col("doc_id").cast("bigint"), lit(0)),
        "variant": xxhash64(text_or_empty()),
    }


def scan_licenses(
    documents: DataFrame,
    templates: DataFrame | None = None,
    min_containment: float = 0.85,
    phrases: Mapping[str, str] = LICENSE_PHRASES,
    token_words: int = 2,
) -> DataFrame:
    """Add ``n_words``, ``phrase_hits``, ``template_hits``, the sorted ``licenses`` from both, and a ``score``.

    A phrase hit has a label and the zero-based index of its first word. A template hit has a block index, a label and
    the containment, which is the fraction of the template found in the block. ``templates`` has ``label`` and ``text``
    columns and defaults to ``LICENSE_TEMPLATES``. The score is 1 if there is a phrase hit, otherwise the highest
    containment, or 0 if there are no hits. Matching is ASCII case-insensitive. A hit is dropped if its block has a hit
    with a more specific label, so ``cc-by-nc`` supersedes ``cc-by``.

    Null text is treated as empty, and templates with no label or fewer than ``token_words`` words never match. Each
    row's result depends only on its own text, so duplicate rows and null or duplicate ids have no effect. Empty input
    gives empty output. Texts are never truncated, and added columns overwrite existing columns of the same name.
    """
    if templates is None:
        templates = constant_table(
            documents.sparkSession, LICENSE_TEMPLATES, "label string, text string"
        )
    hits = _match_templates(
        documents, templates, Fraction(str(min_containment)), token_words
    )
    hit = struct("block", "label", "containment")
    hits = hits.groupBy("doc", "variant", "block").agg(collect_set(hit).alias("own"))
    most_specific = expr(
        "filter(own, hit -> NOT exists(own, other -> startswith(other.label, hit.label || '-')))"
    )
    hits = hits.groupBy("doc", "variant").agg(
        sort_array(flatten(collect_list(most_specific))).alias("template_hits")
    )

    # Compute the join keys up front so that the text does not have to pass through the join.
    join_keys = {key: temp_column_name() for key in _document_key_columns()}
    scanned = _with_phrase_hits(documents, phrases).withColumns(
        {join_keys[key]: value for key, value in _document_key_columns().items()}
    )
    scanned = join_lookup(
        scanned, hits, {key: col(name) for key, name in join_keys.items()}
    ).drop(*join_keys.values())
    scanned = scanned.withColumn("template_hits", coalesce("template_hits", array()))
    max_containment = coalesce(array_max("template_hits.containment"), lit(0.0))
    return scanned.withColumns(
        {
            "licenses": array_sort(
                array_union("phrase_hits.label", "template_hits.label")
            ),
            "score": when(size("phrase_hits") > 0, 1.0).otherwise(max_containment),
        }
    )


def _with_phrase_hits(documents: DataFrame, phrases: Mapping[str, str]) -> DataFrame:
    words_col = temp_column_name()
    tokenized_phrases = [
        (re.findall(WORD_PATTERN, phrase.encode().lower().decode()), label)
        for phrase, label in phrases.items()
    ]

    def find_phrase(phrase_words: list[str], label: str) -> Column:
        phrase_array = array(*map(lit, phrase_words))
        starts = F.filter(
            sequence(lit(1), size(words_col)),
            lambda pos: F.slice(words_col, pos, len(phrase_words)) == phrase_array,
        )
        matches = transform(
            starts,
            lambda pos: struct((pos - 1).alias("word"), lit(label).alias("label")),
        )
        return when(array_contains(words_col, phrase_words[-1]), matches).otherwise(
            array()
        )

    # Build the lowercase word array only if the text contains the last word of a phrase; otherwise just count words.
    may_match = text_or_empty().rlike(
        "(?i)"
        + "|".join(sorted({phrase_words[-1] for phrase_words, _ in tokenized_phrases}))
    )
    with_words = documents.withColumn(
        words_col, when(may_match, extract_words(lower_ascii(text_or_empty())))
    )
    empty_hits = array().cast("array<struct<word:bigint,label:string>>")
    hits = array_sort(
        concat(empty_hits, *[find_phrase(*phrase) for phrase in tokenized_phrases])
    ).alias("phrase_hits")
    n_words = size(extract_words(text_or_empty())).cast("bigint").alias("n_words")
    return expand_struct(with_words, struct(n_words, hits)).drop(words_col)


def _match_templates(
    documents: DataFrame,
    templates: DataFrame,
    min_containment: Fraction,
    token_words: int,
) -> DataFrame:
    """Return ``doc``, ``variant``, ``block``, ``label`` and ``containment`` for each block that matches a template."""
    if not 0 < min_containment <= 1:
        raise ValueError("containment must be above 0 and at most 1")
    templates = templates.select("label", "text", xxhash64("text").alias("template"))
    template_tokens = _tokenize(templates, ["label", "template"], token_words).filter(
        "label IS NOT NULL AND token <> ''"
    )
    template_tokens = materialize(template_tokens.distinct())
    n_template_tokens = template_tokens.count()

    block_keys = ["doc", "variant", "block"]
    doc_key_cols = [value.alias(key) for key, value in _document_key_columns().items()]
    blocks = documents.select(
        *doc_key_cols, split(text_or_empty(), _BLOCK_END_PATTERN).alias("blocks")
    )
    blocks = blocks.select(
        "doc", "variant", posexplode("blocks").alias("block", "text")
    )
    # Tokens that appear in no template cannot contribute to an overlap, so the joins below drop them from the sets.
    fingerprints = broadcast_if_small(
        template_tokens.select("outline").distinct(), n_template_tokens
    )
    block_tokens = _tokenize(blocks, block_keys, token_words, fingerprints)
    vocabulary = template_tokens.select("token").distinct()
    block_tokens = materialize(
        block_tokens.join(
            broadcast_if_small(vocabulary, n_template_tokens), "token", "left_semi"
        )
    )

    frequencies = (
        block_tokens.select("token").union(vocabulary).groupBy("token").count()
    )
    token_ranks = broadcast_if_small(
        materialize(
            frequencies.select("token", struct("count", "token").alias("rank"))
        ),
        n_template_tokens,
    )

    def collect_token_sets(tokens: DataFrame, keys: list[str]) -> DataFrame:
        rarest_first = sort_array(collect_set("rank"))["token"]
        return (
            tokens.join(token_ranks, "token")
            .groupBy(*keys)
            .agg(rarest_first.alias("set"))
        )

    min_overlap = ceil(
        size("set").cast("bigint")
        * min_containment.numerator
        / min_containment.denominator
    ).alias("needed")
    template_sets = collect_token_sets(template_tokens, ["label", "template"]).select(
        "label", col("set").alias("wanted"), min_overlap
    )
    prefix = F.slice("wanted", 1, (size("wanted") - col("needed") + 1).cast("int"))
    prefixes = materialize(
        template_sets.select("*", posexplode(prefix).alias("wanted_before", "token"))
    )
    prefixes = broadcast_if_small(
        prefixes, prefixes.agg(F.sum(size("wanted"))).first()[0] or 0
    )

    probe_blocks = materialize(
        block_tokens.join(prefixes, "token", "left_semi").select(*block_keys).distinct()
    )
    probe_tokens = block_tokens.join(
        broadcast_if_small(probe_blocks, probe_blocks.count()), block_keys, "left_semi"
    )
    probes = collect_token_sets(probe_tokens, block_keys).select(
        "*", posexplode("set").alias("before", "token")
    )
    length_filter = size("set") >= col("needed")
    positional_filter = size("set") - col("before") >= col("needed")
    is_first_shared = ~arrays_overlap(
        F.slice("set", 1, "before"), F.slice("wanted", 1, "wanted_before")
    )
    candidates = probes.join(prefixes, "token").filter(
        length_filter & positional_filter & is_first_shared
    )

    overlap = size(array_intersect("set", "wanted"))
    matches = candidates.filter(overlap >= col("needed"))
    return matches.select(
        *block_keys, "label", (overlap / size("wanted")).alias("containment")
    )
