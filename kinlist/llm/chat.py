"""Normalize chat records with different layouts into turns, using only built-in SQL functions.

A record's fingerprint is a hash of its populated nested field paths. Each distinct fingerprint
maps to one declarative ``Layout``, so a table may mix prompts, instructions and message lists.
``chat_template`` then formats the turns.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from kinlist.llm.columns import text_or_empty

# Maps role aliases to canonical role names.
ROLE_NAMES = {
    "human": "user",
    "prompter": "user",
    "gpt": "assistant",
    "bot": "assistant",
}


@dataclass(frozen=True)
class FixedRoleTurn:
    """A turn with a fixed role, built by joining the text at the given paths with blank lines."""

    role: str
    required: tuple[str, ...] = ()
    optional: tuple[str, ...] = ()

    def turns(self, available_paths: set[str]) -> Column:
        paths = [
            path for path in (*self.required, *self.optional) if path in available_paths
        ]
        text = F.concat_ws(
            "\n\n", *(F.nullif(_extract_text(None, path), F.lit("")) for path in paths)
        )
        turns = F.array(_build_turn(F.lit(self.role), text))
        return (
            turns if self.required else F.filter(turns, lambda turn: turn["text"] != "")
        )


@dataclass(frozen=True)
class Messages:
    """Turns with a role field: one per element of the ``within`` array, or one per record if unset.

    ``renames`` maps layout-specific role names to canonical ones.
    """

    role: str
    text: str
    within: str | None = None
    renames: Mapping[str, str] = field(default_factory=dict)

    @property
    def required(self) -> tuple[str, ...]:
        prefix = f"{self.within}[]." if self.within else ""
        return prefix + self.role, prefix + self.text

    def turns(self, available_paths: set[str]) -> Column:
        def to_turn(message: Column | None) -> Column:
            role = _extract_text(message, self.role)
            role_cases = (
                F.when(role == alias, F.lit(name))
                for alias, name in self.renames.items()
            )
            return _build_turn(
                F.coalesce(*role_cases, role), _extract_text(message, self.text)
            )

        if self.within is None:
            return F.array(to_turn(None))
        return F.coalesce(F.transform(self.within, to_turn), F.array())


@dataclass(frozen=True)
class Layout:
    """Mapping from one record format to turns. In a field path, ``[]`` denotes array elements."""

    name: str
    parts: tuple[FixedRoleTurn | Messages, ...]

    @property
    def paths(self) -> set[str]:
        return {path for part in self.parts for path in part.required}


def _build_exchange(
    prompt_path: str, response_path: str, *context_paths: str
) -> tuple[FixedRoleTurn, ...]:
    return (
        _SYSTEM,
        FixedRoleTurn("user", (prompt_path,), context_paths),
        FixedRoleTurn("assistant", (response_path,)),
    )


_SYSTEM = FixedRoleTurn("system", optional=("system",))
LAYOUTS = (
    Layout("turn_rows", (Messages("role", "text"),)),
    Layout("message_rows", (Messages("role", "content"),)),
    Layout("messages", (_SYSTEM, Messages("role", "content", "messages", ROLE_NAMES))),
    Layout(
        "message_parts",
        (_SYSTEM, Messages("role", "content[].text", "messages", ROLE_NAMES)),
    ),
    Layout(
        "from_value", (_SYSTEM, Messages("from", "value", "conversations", ROLE_NAMES))
    ),
    Layout("prompt_completion", _build_exchange("prompt", "completion")),
    Layout("prompt_response", _build_exchange("prompt", "response")),
    Layout("instruction_output", _build_exchange("instruction", "output", "input")),
    Layout(
        "instruction_response", _build_exchange("instruction", "response", "context")
    ),
    Layout("question_answer", _build_exchange("question", "answer", "context")),
    Layout("request_response", _build_exchange("request.prompt", "response.text")),
)


def normalize_turns(
    records: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Return one (conv_id, turn, position, role, text, layout) row per turn of each record.

    ``turn`` orders records within a conversation and is null if the input has no such column;
    ``position`` orders turns within a record. Null roles and texts become empty strings, and a
    null or empty message list yields no turns. Records are not deduplicated. Columns that no
    layout uses are dropped. Raises ``ValueError`` if no layout matches the schema.
    """
    available_paths = set(field_paths(records.schema))
    matching_layouts = [layout for layout in layouts if layout.paths <= available_paths]
    if not matching_layouts:
        raise ValueError(f"No layout fits the fields {sorted(available_paths)}")
    paths = sorted({path for layout in matching_layouts for path in layout.paths})
    populated_paths = F.concat_ws(
        ",", *(F.when(_is_populated(path), F.lit(path)) for path in paths)
    )
    fingerprint = F.xxhash64(populated_paths)
    # The collect is bounded: at most one row per combination of the declared paths.
    shapes = records.select(fingerprint, populated_paths).distinct().collect()
    layout_by_hash = {
        key: _select_best_layout(matching_layouts, set(shape.split(",")))
        for key, shape in shapes
    }

    def apply_layout(layout: Layout) -> Column:
        turns = F.concat(*(part.turns(available_paths) for part in layout.parts))
        is_selected = fingerprint.isin(
            [key for key in layout_by_hash if layout_by_hash[key] is layout]
        )
        return F.when(
            is_selected,
            F.struct(F.lit(layout.name).alias("name"), turns.alias("turns")),
        )

    turn = F.col("turn") if "turn" in available_paths else F.lit(None).cast("long")
    layout_col = F.coalesce(*map(apply_layout, matching_layouts)).alias("layout")
    return (
        records.select("conv_id", turn.alias("turn"), layout_col)
        .select("*", F.posexplode("layout.turns").alias("position", "said"))
        .selectExpr("conv_id", "turn", "position", "said.*", "layout.name AS layout")
    )


def field_paths(data_type: DataType, prefix: str = "") -> Iterator[str]:
    """Yield the leaf field paths of a nested type, such as ``messages[].role``, skipping maps."""
    if isinstance(data_type, StructType):
        for struct_field in data_type:
            yield from field_paths(
                struct_field.dataType, f"{prefix}.{struct_field.name.lower()}"
            )
    elif isinstance(data_type, ArrayType):
        yield from field_paths(data_type.elementType, f"{prefix}[]")
    elif not isinstance(data_type, MapType):
        yield prefix.removeprefix(".")


def _select_best_layout(layouts: Sequence[Layout], populated_paths: set[str]) -> Layout:
    """Return the layout with the highest fraction of populated paths, taking the first on ties."""
    return max(
        layouts,
        key=lambda layout: len(layout.paths & populated_paths) / len(layout.paths),
    )


def _is_populated(path: str) -> Column:
    outer_path, is_array, _ = path.partition("[]")
    return F.array_size(outer_path) > 0 if is_array else F.col(outer_path).isNotNull()


def _extract_text(value: Column | None, path: str) -> Column:
    """Extract the text at ``path`` in ``value`` (or the record if None), concatenating arrays."""
    head, is_array, rest = path.partition("[].")
    for name in head.split("."):
        value = F.col(name) if value is None else value[name]
    if is_array:
        return F.array_join(
            F.transform(value, lambda element: _extract_text(element, rest)), ""
        )
    return value.cast("string")


def _build_turn(role: Column, text: Column) -> Column:
    return F.struct(
        text_or_empty(role).alias("role"), text_or_empty(text).alias("text")
    )
