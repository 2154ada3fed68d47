"""Corpus-wide PII pseudonymization with consistent, realistic surrogates.

Each entity, such as a phone number in any of its formats, maps to one surrogate derived from a
secret key. The surrogate preserves the entity's type, script, gender and format, and has a valid
check digit where applicable. All mentions of an entity therefore stay consistent, and collision
checks keep distinct entities distinct.

All document processing uses built-in Spark functions.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    explode,
    flatten,
    get,
    inline,
    isnotnull,
    lit,
    log2,
    monotonically_increasing_id,
    nvl2,
    regexp_extract,
    regexp_extract_all,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    upper,
    when,
)

from fundsieve.llm.frames import (
    annotate,
    hint_shuffle_hash,
    select_keyed_texts,
    store,
    text_or_empty,
)
from fundsieve.llm.pii_kinds import (
    FAMILY_NAME,
    STRUCTURED_ENTITY_TYPES,
    GENDERED_TITLES,
    PERSON_PATTERN,
    POSSIBLE_PERSON_PATTERN,
    TITLED_GIVEN_NAME_PATTERN,
    TITLES,
    EntityType,
    build_given_name_type,
    given_value,
    interleave,
    build_unlisted_given_name_type,
    strip_accents,
)
from fundsieve.plans.frames import stack
from fundsieve.plans.joins import lookup_join
from fundsieve.plans.scratch import materialize_and_count

_ENTITY_KEY = ["kind", "value"]
_OPEN = r"(?<![\p{L}\p{N}])(?:"
_CLOSE = r")(?![\p{L}\p{N}])"
_FORMATTED_PII_PATTERN = "|".join(kind.pattern for kind in STRUCTURED_ENTITY_TYPES)
_NAME_PART = r"\p{Lu}\p{L}++"

# No match starts at a plain lowercase word, so checking this first short-circuits on most words.
_NOT_PROSE = r"(?!\p{Ll}++[ ,\n])"


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """Replace PII in ``text`` with surrogates, and add ``n_replaced`` and ``kinds`` columns.

    Detects email addresses, phone, card, IBAN and social security numbers, IP addresses, access
    keys, and full names that follow a title or start with a known given name. The first part of a
    multi-part name after a title is treated as a given name and recognized across the corpus, with
    its gender inferred from its titles. Once a name is detected, its parts are replaced throughout
    that document. Numbers with an invalid checksum are skipped, except for 16-digit card numbers.

    Texts with no detected PII, including nulls, are returned unchanged. The output is deterministic
    for a given key and corpus. The scratch directory contains raw PII during the run, and query
    plans contain a key hash that is as sensitive as the key, so protect both like the input data.
    """
    if not key:
        raise ValueError("surrogates need a secret key")
    key = hashlib.sha256(key.encode()).hexdigest()
    given_name_type = build_given_name_type(key)
    kinds = (*STRUCTURED_ENTITY_TYPES, given_name_type, FAMILY_NAME)

    pii_pattern = f"{_FORMATTED_PII_PATTERN}|{PERSON_PATTERN}|{POSSIBLE_PERSON_PATTERN}"
    may_contain_pii = text_or_empty().rlike(
        f"{_OPEN}{_NOT_PROSE}(?:{pii_pattern}){_CLOSE}"
    )
    candidate_docs = store(docs.filter(may_contain_pii))
    split_docs = store(_split_at_mentions(candidate_docs))
    mentions = store(_resolve_entities(split_docs, kinds, given_name_type))

    entities = mentions.select(_ENTITY_KEY).filter(isnotnull("value")).distinct()
    is_given_name = col("kind") == given_name_type.name
    surrogates = stack(
        _assign_given_name_surrogates(
            entities.filter(is_given_name), split_docs, given_name_type, key
        ),
        assign_surrogates(
            entities.filter(~is_given_name),
            (*STRUCTURED_ENTITY_TYPES, FAMILY_NAME),
            key,
        ),
    )

    formatted_surrogate = _dispatch_by_kind(
        kinds, lambda kind: kind.write(col("surrogate"), col("mention"))
    )
    replacement = when(isnotnull("surrogate"), formatted_surrogate).otherwise(
        col("mention")
    )
    replacements = (
        lookup_join(mentions, surrogates, ["value", "kind"])
        .groupBy("row")
        .agg(
            collect_list(_positioned_text(replacement, col("place"))).alias("new"),
            F.count("surrogate").alias("n_replaced"),
            sort_array(collect_set(nvl2("surrogate", "kind", lit(None)))).alias(
                "kinds"
            ),
        )
    )
    span_texts = sort_array(concat("new", "lookalikes"))["text"]
    rewritten = split_docs.join(hint_shuffle_hash(replacements), "row").select(
        "doc_id",
        "doc_key",
        interleave("gaps", span_texts).alias("text"),
        "n_replaced",
        "kinds",
    )

    empty_stats = {
        "n_replaced": lit(0).cast("long"),
        "kinds": array().cast("array<string>"),
    }

    def build_output_columns(annotation: Column) -> dict[str, Column]:
        defaults = {"text": col("text"), **empty_stats}
        return {
            name: coalesce(annotation[name], value) for name, value in defaults.items()
        }

    clean_docs = docs.filter(~may_contain_pii).withColumns(empty_stats)
    return clean_docs.union(annotate(candidate_docs, rewritten, build_output_columns))


def assign_surrogates(
    entities: DataFrame,
    kinds: Sequence[EntityType],
    key: str,
    reserved: Sequence[DataFrame] = (),
) -> DataFrame:
    """Assign a collision-free ``surrogate`` to each distinct ``kind`` and ``value``.

    Each attempt generates one candidate per pending entity. Candidates that match a real value or
    an assigned surrogate are rejected, and ties go to the entity with the smallest value. The few
    remaining entities are retried with a new seed. The ``kind`` and ``surrogate`` pairs in
    ``reserved`` are never assigned. Collision checks are accent-insensitive.
    """
    pending = store(entities)
    used_dfs = [pending.select("kind", col("value").alias("surrogate")), *reserved]
    collision_key = strip_accents(col("surrogate"))
    for attempt in count():
        seed = sha2(concat_ws("\n", lit(key), lit(attempt), *_ENTITY_KEY), 256)
        candidate = _dispatch_by_kind(
            kinds,
            lambda kind: kind.invent(
                col("value"), col("seed"), attempt // kind.patience
            ),
        )
        candidates = store(
            pending.withColumn("seed", seed).withColumn("surrogate", candidate)
        )
        accepted = store(
            candidates.withColumn("look", collision_key)
            .join(
                stack(*used_dfs).select("kind", collision_key.alias("look")),
                ["kind", "look"],
                "left_anti",
            )
            .groupBy("kind", "look")
            .agg(F.min(struct("value", "surrogate")).alias("winner"))
            .select("kind", "winner.*")
        )
        used_dfs.append(accepted)
        pending, num_pending = materialize_and_count(
            store, pending.join(accepted, _ENTITY_KEY, "left_anti")
        )
        if not num_pending:
            return stack(*used_dfs[1 + len(reserved) :])


def _assign_given_name_surrogates(
    names: DataFrame, split_docs: DataFrame, given_name_type: EntityType, key: str
) -> DataFrame:
    """Map listed names to their successors and generate the rest, by gender if their titles agree."""
    names = store(names.withColumn("surrogate", given_name_type.invent(col("value"))))
    listed = names.filter("surrogate IS NOT NULL")
    unlisted = names.filter("surrogate IS NULL")
    if unlisted.isEmpty():
        return listed

    title = regexp_extract("person", _NAME_PART, 0)
    title_gender = coalesce(
        *(when(title.isin(t.split()), g) for g, t in GENDERED_TITLES.items())
    )
    genders = (
        split_docs.select(explode("titled").alias("person"))
        .withColumn("value", explode(_extract_given_names(col("person"))))
        .groupBy("value")
        .agg(
            when(F.min(title_gender) == F.max(title_gender), F.min(title_gender)).alias(
                "gender"
            )
        )
    )
    reserved = listed.select(
        "kind", explode(array("value", "surrogate")).alias("surrogate")
    )
    with_gender = unlisted.select(_ENTITY_KEY).join(genders, "value", "left")
    generated = assign_surrogates(
        with_gender, [build_unlisted_given_name_type(col("gender"))], key, [reserved]
    )
    return stack(listed, generated)


def _extract_given_names(titled_names: Column) -> Column:
    """Extract normalized given names from a string of titles and given names."""
    parts = regexp_extract_all(titled_names, lit(_NAME_PART), 0)
    return transform(array_except(parts, lit(TITLES.split())), given_value)


def _with_person_names(texts: DataFrame) -> DataFrame:
    """Add detected person names as ``people``, also using given names learned from other texts."""

    def extract_distinct(pattern: str) -> Column:
        return array_distinct(
            regexp_extract_all("text", lit(f"{_OPEN}{pattern}{_CLOSE}"), 0)
        )

    name_columns = {
        "people": array_join(extract_distinct(PERSON_PATTERN), ","),
        "possible": extract_distinct(POSSIBLE_PERSON_PATTERN),
    }
    texts = store(texts.withColumns(name_columns))
    titled_names = array_join(
        regexp_extract_all("people", lit(TITLED_GIVEN_NAME_PATTERN), 0), " "
    )
    learned_names = texts.select(
        explode(_extract_given_names(titled_names)).alias("value")
    ).distinct()
    candidate_names = texts.select(
        "doc_key", explode("possible").alias("person")
    ).withColumn("value", given_value(regexp_extract("person", _NAME_PART, 0)))
    confirmed_names = (
        lookup_join(candidate_names, learned_names, "value", "left_semi")
        .groupBy("doc_key")
        .agg(collect_list("person").alias("further"))
    )
    all_names = explode(array(concat_ws(",", "people", "further")))
    return texts.join(hint_shuffle_hash(confirmed_names), "doc_key", "left").withColumn(
        "people", all_names
    )


def _split_at_mentions(docs: DataFrame) -> DataFrame:
    """Split documents into PII ``mentions``, false positives (``lookalikes``) and ``gaps``.

    A text containing names is split at every capitalized word, and each word is looked up in those
    names. A regex alternation of the names would take quadratic time on a long list of people.
    ``gaps`` holds the text around the matches, ``row`` is a unique row id, and ``titled`` lists the
    given names that follow a title, each with that title.
    """
    parts = regexp_extract_all("people", lit(_NAME_PART), 0)
    names = array_except(parts, lit(TITLES.split()))
    name_variants = sort_array(flatten(transform(names, lambda n: array(n, upper(n)))))
    has_names = size("names") > 0

    def split_on(alternatives: str) -> Column:
        pattern = f"{_OPEN}{_NOT_PROSE}(?:{alternatives}){_CLOSE}"
        matches = transform(
            regexp_extract_all("text", lit(pattern), 0), _positioned_text
        )
        return struct(matches.alias("found"), split("text", pattern).alias("gaps"))

    def is_mention(span: Column) -> Column:
        text = span["text"]
        return (
            ~has_names
            | _is_in_sorted_array(text, col("names"))
            | text.rlike(f"^(?:{_FORMATTED_PII_PATTERN})$")
        )

    # Use generators (explode, inline) to evaluate these steps once per row instead of once per word.
    split_result = when(
        has_names, split_on(f"{_FORMATTED_PII_PATTERN}|{_NAME_PART}")
    ).otherwise(split_on(_FORMATTED_PII_PATTERN))
    return (
        _with_person_names(select_keyed_texts(docs).distinct())
        .withColumn("names", explode(array(name_variants)))
        .select("doc_id", "doc_key", "people", "names", inline(array(split_result)))
        .select(
            monotonically_increasing_id().alias("row"),
            "doc_id",
            "doc_key",
            F.filter("found", is_mention).alias("mentions"),
            F.filter("found", lambda span: ~is_mention(span)).alias("lookalikes"),
            "gaps",
            regexp_extract_all("people", lit(TITLED_GIVEN_NAME_PATTERN), 0).alias(
                "titled"
            ),
        )
    )


def _positioned_text(text: Column, place: Column) -> Column:
    return struct(place.alias("place"), text.alias("text"))


def _is_in_sorted_array(value: Column, sorted_array: Column) -> Column:
    """Check by binary search whether a sorted array contains ``value``. It must be non-empty."""

    def advance_index(index: Column, exponent: Column) -> Column:
        next_index = index + F.pow(2, exponent).cast("int")
        return when(get(sorted_array, next_index) <= value, next_index).otherwise(index)

    exponents = sequence(log2(size(sorted_array)).cast("int"), lit(0))
    return get(sorted_array, aggregate(exponents, lit(0), advance_index)) == value


def _resolve_entities(
    split_docs: DataFrame, kinds: Sequence[EntityType], given_name_type: EntityType
) -> DataFrame:
    """Resolve each ``mention``, keyed by ``row`` and ``place``, to an entity ``kind`` and ``value``."""
    mention = col("mention")
    matches = (
        when(mention.rlike(f"^(?:{kind.pattern})$"), kind.name) for kind in kinds
    )
    given_names = sort_array(_extract_given_names(array_join("titled", " ")))

    def add_title_flag(span: Column) -> Column:
        is_titled = (size("given") > 0) & _is_in_sorted_array(
            given_value(span["text"]), col("given")
        )
        return span.withField("is_titled", is_titled)

    exploded_mentions = inline(transform("mentions", add_title_flag)).alias(
        "place", "mention", "is_titled"
    )
    return (
        split_docs.withColumn("given", explode(array(given_names)))
        .select("row", exploded_mentions)
        .withColumn(
            "kind", coalesce(when(col("is_titled"), given_name_type.name), *matches)
        )
        .withColumn(
            "value", _dispatch_by_kind(kinds, lambda kind: kind.identify(mention))
        )
    )


def _dispatch_by_kind(
    kinds: Sequence[EntityType], build_expr: Callable[[EntityType], Column]
) -> Column:
    return coalesce(
        *(when(col("kind") == kind.name, build_expr(kind)) for kind in kinds)
    )
