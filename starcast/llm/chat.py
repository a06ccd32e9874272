"""Format conversations for fine-tuning using a declarative chat template.

The template is a finite-state machine whose state is the previous turn's role. It defines the valid
role transitions, each role's delimiters, and which roles contribute to the loss. Only built-in
Spark functions are used. Validating turn order shuffles no text and distributes even a single
conversation across tasks; only :func:`assemble_conversations` collects a conversation into one row.
"""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    create_map,
    expr,
    flatten,
    isnull,
    lit,
    regexp_extract,
    replace,
    sort_array,
    split,
    struct,
    transform,
    try_element_at,
    when,
)

from starcast.operators.joins import left_join_sparse
from starcast.operators.ranking import row_number_by_group
from starcast.scratch import materialize

ESCAPE = "\\"


@dataclass(frozen=True)
class Role:
    """A role's turn header, allowed next roles, and whether it may end a conversation."""

    header: str
    then: tuple[str, ...]
    may_end: bool = False
    trained: bool = False


def _default_roles() -> dict[str, Role]:
    return {
        "system": Role("### System: ", then=("user",)),
        "user": Role("### User: ", then=("assistant",), may_end=True),
        "assistant": Role(
            "### Assistant: ", then=("user", "tool"), may_end=True, trained=True
        ),
        "tool": Role("### Tool: ", then=("tool", "assistant")),
    }


@dataclass(frozen=True)
class Template:
    """A chat template defining the roles, which may come ``first``, and the turn delimiters.

    An undeclared role's name is wrapped in the two ``stranger`` delimiters. Every delimiter
    contains one of the ``controls`` and escaped text never does, so content cannot inject a turn.
    With ``train_footer`` the model also learns to end its turns.
    """

    roles: Mapping[str, Role] = field(default_factory=_default_roles)
    first: tuple[str, ...] = ("system", "user")
    footer: str = "</turn>\n"
    stranger: tuple[str, str] = ("### <role>", "</role>: ")
    controls: tuple[str, ...] = ("###", "</turn>", "</role>")
    train_footer: bool = False

    def __post_init__(self):
        delimiters = [
            self.footer,
            *self.stranger,
            *(role.header for role in self.roles.values()),
        ]
        if not all(
            any(control in delimiter for control in self.controls)
            for delimiter in delimiters
        ):
            raise ValueError("Every header and footer must hold a control string")
        if len(self.controls) > 9 or any(
            ESCAPE in c or c[0].isdigit() for c in self.controls
        ):
            raise ValueError(
                "Allowed are nine control strings without backslash or leading digit"
            )

    def escape(self, text: Column) -> Column:
        """Write the backslash as ``\\0``, and the control strings as ``\\1``, ``\\2`` and so on."""
        for raw, escaped in self._codes():
            text = replace(text, lit(raw), lit(escaped))
        return text

    def unescape(self, text: Column) -> Column:
        for raw, escaped in reversed(self._codes()):
            text = replace(text, lit(escaped), lit(raw))
        return text

    def segments(self, role: Column, text: Column) -> Column:
        """Return a turn's header, content and footer, each as a struct of ``text`` and ``loss``."""
        prefix, suffix = map(lit, self.stranger)
        headers = {name: spec.header for name, spec in self.roles.items()}
        header = coalesce(
            _map_lookup(role, headers), concat(prefix, self.escape(role), suffix)
        )
        is_trained = role.isin(
            [name for name, spec in self.roles.items() if spec.trained]
        )
        parts = [
            (header, lit(False)),
            (self.escape(text), is_trained),
            (lit(self.footer), is_trained & lit(self.train_footer)),
        ]
        return array(
            *(struct(part.alias("text"), loss.alias("loss")) for part, loss in parts)
        )

    def parse(self, formatted: Column) -> Column:
        """Parse a formatted conversation into each turn's original ``role`` and ``text``."""
        role_by_header = {spec.header: name for name, spec in self.roles.items()}
        prefix, suffix = map(re.escape, self.stranger)
        pattern = f"(?s)^(?:({'|'.join(map(re.escape, role_by_header))})|{prefix}(.*?){suffix})(.*)"

        def parse_turn(turn: Column) -> Column:
            header, unknown_role, text = (
                regexp_extract(turn, pattern, n) for n in (1, 2, 3)
            )
            role = coalesce(
                _map_lookup(header, role_by_header), self.unescape(unknown_role)
            )
            return struct(role.alias("role"), self.unescape(text).alias("text"))

        turns = F.filter(
            split(formatted, re.escape(self.footer)), lambda part: part != ""
        )
        return transform(turns, parse_turn)

    def allows(self, state: Column, role: Column) -> Column:
        """Check whether a transition is valid. A null state is the start; a null role, the end."""
        transitions = [(None, name) for name in self.first]
        for name, spec in self.roles.items():
            transitions += [(name, next_role) for next_role in spec.then]
            transitions += [(name, None)] if spec.may_end else []
        conditions = (
            state.eqNullSafe(src) & role.eqNullSafe(dst) for src, dst in transitions
        )
        return reduce(lambda acc, condition: acc | condition, conditions, lit(False))

    def _codes(self) -> list[tuple[str, str]]:
        return [(raw, f"{ESCAPE}{n}") for n, raw in enumerate([ESCAPE, *self.controls])]


def format_turns(turns: DataFrame, template: Template = Template()) -> DataFrame:
    """Return ``conv_id``, ``turn``, ``role``, ``segments`` and a nullable ``fault`` for each row.

    Invalid turns are flagged, never dropped. ``fault`` is ``bad_number`` for a null or duplicate
    turn number, ``bad_role`` for an invalid role transition, or ``bad_end`` for an invalid final
    role. A null text or role is treated as empty, and rows with a null ``conv_id`` form one
    conversation. Other columns are ignored, and empty input returns no rows.
    """
    normalized = turns.select(
        struct("conv_id", "turn").alias("place"),
        *(coalesce(col(c).cast("string"), lit("")).alias(c) for c in ("role", "text")),
    )
    validated = left_join_sparse(
        normalized, materialize(_validate_turns(normalized, template)), "place"
    )
    segments = template.segments(col("role"), col("text"))
    return validated.select("place.*", "role", segments.alias("segments"), "fault")


def assemble_conversations(formatted: DataFrame) -> DataFrame:
    """Build one training example per conversation, with ``text``, ``segments`` and ``valid``.

    Turns are ordered by number (nulls last), then by role and text. Each example is a single row,
    so a conversation must fit in a task's memory; :func:`format_turns` has no such limit.
    """
    turns = sort_array(collect_list(struct(isnull("turn"), "turn", "role", "segments")))
    examples = formatted.groupBy("conv_id").agg(
        flatten(turns["segments"]).alias("segments"),
        (count("fault") == 0).alias("valid"),
    )
    return examples.withColumn("text", array_join("segments.text", ""))


def _validate_turns(turns: DataFrame, template: Template) -> DataFrame:
    """Find invalid turns by joining each turn to its predecessor and checking the transition."""
    unique_turns = turns.groupBy("place").agg(
        F.min("role").alias("role"), count("*").alias("copies")
    )
    # Wrap the id in a struct to make the join key null-safe.
    unique_turns = unique_turns.withColumn("conversation", struct("place.conv_id"))
    ranked = row_number_by_group(
        unique_turns, "conversation", [asc_nulls_last("place.turn")]
    )
    previous = ranked.selectExpr(
        "conversation", "rank + 1 AS rank", "role AS state", "place AS last_place"
    )
    transitions = ranked.join(previous, ["conversation", "rank"], "full")
    is_end = isnull("role")
    is_allowed = template.allows(col("state"), col("role"))
    fault = (
        when(is_end, when(~is_allowed, "bad_end"))
        .when(expr("copies > 1 OR place.turn IS NULL"), "bad_number")
        .when(~is_allowed, "bad_role")
    )
    faults = transitions.select(
        coalesce("place", "last_place").alias("place"), fault.alias("fault")
    )
    return (
        faults.dropna(subset="fault")
        .groupBy("place")
        .agg(F.max("fault").alias("fault"))
    )


def _map_lookup(key: Column, mapping: Mapping[str, str]) -> Column:
    return try_element_at(
        create_map(*(lit(x) for pair in mapping.items() for x in pair)), key
    )
