"""Replace PII with realistic surrogates, using only built-in Spark functions.

A surrogate is derived from a keyed hash of its entity and preserves its type, format, script and
gender. All mentions of an entity get the same surrogate across the corpus. Collision checks ensure
that distinct entities get distinct surrogates and that none is a real value from the corpus. There
are too few given names for that guarantee, so each list is permuted in a key-dependent cycle.

The corpus is scanned once to find mentions, and only texts with mentions are shuffled and
rewritten. Mentions are materialized in the shared scratch directory, and a digest of the key
appears in the query plan, so protect that directory and Spark's event logs like the corpus itself.
"""

import hmac
from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    left,
    lit,
    map_from_arrays,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    repeat,
    sha2,
    sort_array,
    split,
    struct,
    transform,
    try_element_at,
    when,
    zip_with,
)

from starcast.llm import pii_kinds
from starcast.llm.pii_kinds import GIVEN_NAMES, EntityKind
from starcast.llm.rows import doc_key, let, unwrap_rows, wrap_rows
from starcast.operators.joins import left_join_sparse, lookup_join
from starcast.scratch import materialize

# After this many collisions, assume the format is short of unused values and lengthen the surrogate.
MAX_FORMAT_PRESERVING_ATTEMPTS = 4
MAX_ATTEMPTS = 64

_ENTITY_KEY_COLUMNS = ["kind", "canonical"]
_SEPARATOR = "\x1f"


def replace_pii(
    docs: DataFrame, key: str, given_names: Mapping[tuple, str] = GIVEN_NAMES
) -> DataFrame:
    """Replace PII in ``text`` with surrogates and add the mention count as ``n_replaced``.

    Detects email, IP and MAC addresses, IBANs, phone, card and social security numbers, secrets,
    and names that follow a title or start with one of the ``given_names``. The result is
    deterministic for a given key and corpus.

    Text that is null, empty or has no matches is unchanged. IDs may be null or duplicated, and
    empty input returns no rows. Other columns are preserved, except an existing ``n_replaced``.
    """
    substitutions = _build_name_substitutions(given_names, key)
    kinds = [
        *pii_kinds.STRUCTURED_KINDS,
        pii_kinds.build_person_kind(list(substitutions)),
    ]
    alternation = "|".join(f"(?:{kind.lead}){kind.value}" for kind in kinds)
    pattern = f"(?<!{pii_kinds.WORD_CHARACTER})(?:{alternation})"

    matches = docs.select(
        doc_key(),
        posexplode(regexp_extract_all("text", lit(pattern), 0)).alias(
            "number", "mention"
        ),
    )
    parts = materialize(_split_mentions(matches.distinct(), kinds, substitutions))
    surrogates = _assign_surrogates(
        parts.dropna(subset="kind").select(*_ENTITY_KEY_COLUMNS).distinct(), kinds, key
    )
    rewritten = materialize(
        _rewrite_mentions(lookup_join(parts, surrogates, _ENTITY_KEY_COLUMNS), kinds)
    )

    text = col("row.text").cast("string")
    mentions = col("mentions")
    interleaved = zip_with(
        split(text, pattern), mentions, lambda a, b: concat_ws("", a, b)
    )
    return unwrap_rows(
        left_join_sparse(wrap_rows(docs, doc_key()), rewritten, "doc_key"),
        text=when(mentions.isNull(), text).otherwise(array_join(interleaved, "")),
        n_replaced=coalesce(array_size(mentions), lit(0)),
    )


def _build_name_substitutions(
    given_names: Mapping[tuple, str], key: str
) -> dict[str, str]:
    """Map each given name to the next in its list, ordered by keyed hash and wrapping around."""
    substitutions = {}
    for names in given_names.values():
        cycle = sorted(names.split(), key=lambda name: _keyed_digest(key, name))
        if len(cycle) < 2 or not substitutions.keys().isdisjoint(cycle):
            raise ValueError(
                "Each list needs two given names or more, and none of another list"
            )
        substitutions |= zip(cycle, cycle[1:] + cycle[:1])
    return substitutions


def _keyed_digest(key: str, message: str) -> str:
    return hmac.new(key.encode(), message.encode(), "sha256").hexdigest()


def _dispatch_by_kind(
    kinds: Sequence[EntityKind], build_expr: Callable[[EntityKind], Column]
) -> Column:
    kinds_by_name = {kind.name: kind for kind in kinds}
    return coalesce(
        *(
            when(col("kind") == name, build_expr(kind))
            for name, kind in kinds_by_name.items()
        )
    )


def _split_mentions(
    mentions: DataFrame, kinds: Sequence[EntityKind], substitutions: Mapping[str, str]
) -> DataFrame:
    """Split mentions into parts. Entities have a ``kind``; other parts have their final text."""
    mention = col("mention")
    titles = *pii_kinds.TITLES, *pii_kinds.CASELESS_TITLES
    substitutions = {
        **{
            name.upper(): substitute.upper()
            for name, substitute in substitutions.items()
        },
        **substitutions,
    }

    def build_part(kind: Column | str | None, text: Column) -> Column:
        return struct(lit(kind).cast("string").alias("kind"), text.alias("text"))

    def split_prefix_and_value(kind: EntityKind) -> Column:
        pattern = f"^({kind.lead})({kind.value})$"
        prefix, value = (regexp_extract(mention, pattern, group) for group in (1, 2))
        return when(
            mention.rlike(pattern),
            array(build_part(None, prefix), build_part(kind.name, value)),
        )

    def build_name_part(word: Column) -> Column:
        name_map = map_from_arrays(
            lit(list(substitutions)), lit(list(substitutions.values()))
        )
        substitute = try_element_at(name_map, word)
        is_entity = word.rlike(r"\p{L}") & ~word.isin(*titles) & substitute.isNull()
        return build_part(when(is_entity, person_kind.name), coalesce(substitute, word))

    *structured_kinds, person_kind = kinds
    words = regexp_extract_all(mention, lit("[^ .-]+|[ .-]+"), 0)
    parts_array = coalesce(
        *map(split_prefix_and_value, structured_kinds),
        transform(words, build_name_part),
    )
    parts = mentions.select(
        "doc_key", "number", posexplode(parts_array).alias("place", "part")
    )
    return parts.select("doc_key", "number", "place", "part.*").withColumn(
        "canonical", _dispatch_by_kind(kinds, lambda kind: kind.canonical(col("text")))
    )


def _assign_surrogates(
    entities: DataFrame, kinds: Sequence[EntityKind], key: str
) -> DataFrame:
    """Assign each entity a ``surrogate`` that collides with no real entity or other surrogate.

    If several entities generate the same unused value, the smallest gets it and the others retry.
    """
    pending = materialize(entities)
    reserved = pending.toDF("kind", "surrogate")
    assignments = []
    for attempt in range(MAX_ATTEMPTS):
        candidates = pending.withColumn(
            "surrogate", _generate_surrogate(kinds, key, attempt)
        )
        deduplicated = candidates.groupBy("kind", "surrogate").agg(
            F.min("canonical").alias("canonical")
        )
        assignments.append(
            materialize(deduplicated.join(reserved, ["kind", "surrogate"], "anti"))
        )
        pending = materialize(
            pending.join(assignments[-1], _ENTITY_KEY_COLUMNS, "anti")
        )
        if pending.isEmpty():
            return reduce(DataFrame.union, assignments)
        reserved = reserved.union(assignments[-1].select("kind", "surrogate"))
    raise RuntimeError(f"{pending.count()} entities found no free surrogate")


def _generate_surrogate(kinds: Sequence[EntityKind], key: str, attempt: int) -> Column:
    canonical = col("canonical")
    secret = lit(_keyed_digest(key, f"attempt {attempt}"))
    seed = sha2(concat_ws(_SEPARATOR, secret, "kind", canonical, secret), 256)
    padding = repeat(
        left(canonical, lit(2)), max(attempt + 1 - MAX_FORMAT_PRESERVING_ATTEMPTS, 0)
    )
    template = concat(padding, canonical)
    return let(
        seed,
        lambda bound_seed: _dispatch_by_kind(
            kinds, lambda kind: kind.invent(template, bound_seed)
        ),
    )


def _rewrite_mentions(parts: DataFrame, kinds: Sequence[EntityKind]) -> DataFrame:
    """Return each document's rewritten ``mentions`` in order of appearance."""
    rendered = _dispatch_by_kind(
        kinds, lambda kind: kind.render(col("text"), col("surrogate"))
    )
    separator = when((col("number") > 0) & (col("place") == 0), _SEPARATOR)
    text = concat_ws("", separator, coalesce(rendered, "text")).alias("text")
    sorted_texts = sort_array(collect_list(struct("number", "place", text)))["text"]
    return parts.groupBy("doc_key").agg(
        split(array_join(sorted_texts, ""), _SEPARATOR).alias("mentions")
    )
