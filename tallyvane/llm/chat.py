"""Format conversations for fine-tuning, and mark the text that the loss is computed on.

A template is text with ``{{ expression }}`` and these tags::

    {% for message in messages %} ... {% endfor %}
    {% if ... %} ... {% elif ... %} ... {% else %} ... {% endif %}
    {% generation %} ... {% endgeneration %}

The loop must appear once, at the top level. It exposes ``message.role``, ``message.text``,
``loop.index0``, ``loop.first`` and ``loop.last``. Expressions support these variables, literals,
template constants, ``+``, comparisons, ``and``, ``or``, ``not`` and ``a if b else c``. Function
calls and Python attribute access are not allowed, so a template is sandboxed to its conversation.
A ``-`` inside a tag delimiter strips the whitespace on that side.

A template is parsed, constant-folded and compiled to closures once, before the job starts. Each
turn depends only on its own row and position, so Spark can render a conversation of any length
in parallel.
"""

import ast
import hashlib
import operator
import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    row_number,
    sequence,
    struct,
)

from tallyvane.operators.running import with_running_sum
from tallyvane.sources.storage import ensure_checkpoint_dir

INSTRUCTION_TEMPLATE = """
{{- bos -}}
{%- for message in messages -%}
    {%- if message.role == "user" -%}
        [INST]{{ message.text }}[/INST]
    {%- elif message.role == "assistant" -%}
        [ANSWER]{% generation %}{{ message.text }}{% endgeneration %}{{ eos }}
    {%- else -%}
        [ROLE]{{ message.role }}[TEXT]{{ message.text }}[/ROLE]
    {%- endif -%}
{%- endfor -%}
{%- if add_generation_prompt -%} [ANSWER] {%- endif -%}
"""
INSTRUCTION_CONSTANTS = {"bos": "<s>", "eos": "</s>", "add_generation_prompt": False}
INSTRUCTION_CONTROL_TOKENS = (
    "<s> </s> [INST] [/INST] [ANSWER] [ROLE] [TEXT] [/ROLE]".split()
)
INSTRUCTION_TURN_PATTERN = re.compile(
    r"\[INST\](?P<user>.*?)\[/INST\]"
    r"|\[ANSWER\](?P<assistant>.*?)</s>"
    r"|\[ROLE\](?P<role>.*?)\[TEXT\](?P<text>.*?)\[/ROLE\]",
    re.DOTALL,
)

TEMPLATE_TAG_PATTERN = re.compile(r"(\{\{.*?\}\}|\{%.*?%\})", re.DOTALL)
TURN_FIELDS = {"message.role", "message.text", "loop.index0", "loop.first", "loop.last"}
OPERATORS = {
    ast.Add: operator.add,
    ast.Eq: operator.eq,
    ast.NotEq: operator.ne,
    ast.Lt: operator.lt,
    ast.LtE: operator.le,
    ast.Gt: operator.gt,
    ast.GtE: operator.ge,
    ast.In: lambda item, items: item in items,
    ast.NotIn: lambda item, items: item not in items,
    ast.Not: operator.not_,
}
ROWS_PER_BATCH = 4_096

# A syntax tree node is a tuple whose first element is the node type:
#   ("constant", value)                ("name", name)
#   ("apply", function, *operands)     ("if", condition, then, otherwise)
#   ("output", *parts)                 ("generation", output)             ("for", output)
Node = tuple


def _parse_expression(node: ast.expr) -> Node:
    """Convert a Python expression AST to a template node, rejecting unsupported syntax."""
    match node:
        case ast.Constant(str() | int() as value):
            return "constant", value
        case ast.Name(name):
            return "name", name
        case ast.Attribute(ast.Name(owner), field):
            return "name", f"{owner}.{field}"
        case ast.IfExp(condition, then, otherwise):
            return "if", *map(_parse_expression, (condition, then, otherwise))
        case ast.BoolOp(op, [first, *rest]):
            left = _parse_expression(first)
            right = _parse_expression(ast.BoolOp(op, rest) if rest[1:] else rest[0])
            return (
                "if",
                left,
                *((right, left) if isinstance(op, ast.And) else (left, right)),
            )
        case ast.List(items) | ast.Tuple(items):
            return "apply", lambda *values: values, *map(_parse_expression, items)
        case ast.UnaryOp(op, operand) if type(op) in OPERATORS:
            return "apply", OPERATORS[type(op)], _parse_expression(operand)
        case ast.BinOp(a, op, b) | ast.Compare(a, [op], [b]) if type(op) in OPERATORS:
            return (
                "apply",
                OPERATORS[type(op)],
                _parse_expression(a),
                _parse_expression(b),
            )
    raise ValueError(f"Not allowed in a template: {ast.unparse(node)}")


def parse_template(source: str) -> Node:
    """Parse a template into its syntax tree. Raises ``ValueError`` if it is malformed."""
    segments = TEMPLATE_TAG_PATTERN.split(source)
    for i in range(1, len(segments), 2):
        if segments[i][2] == "-":
            segments[i - 1] = segments[i - 1].rstrip()
        if segments[i][-3] == "-":
            segments[i + 1] = segments[i + 1].lstrip()
    tokens = zip(segments[::2], [*segments[1::2], None])

    def parse_expr(code: str) -> Node:
        try:
            return _parse_expression(ast.parse(code.strip(), mode="eval").body)
        except SyntaxError as error:
            raise ValueError(f"Not an expression: {code!r}") from error

    def parse_block(*end_tags: str) -> tuple[Node, str, str]:
        """Parse up to one of ``end_tags``. Return the block and that tag's keyword and argument."""
        parts = []
        for text, tag in tokens:
            if "{{" in text or "{%" in text:
                raise ValueError(f"Unclosed tag in {text!r}")
            parts.append(("constant", text))
            if tag is None:
                break
            code = tag[2:-2].removeprefix("-").removesuffix("-").strip()
            keyword, _, argument = code.partition(" ")
            if tag.startswith("{{"):
                parts.append(parse_expr(code))
            elif keyword in end_tags:
                return ("output", *parts), keyword, argument
            elif keyword == "if":
                parts.append(parse_conditional(argument))
            elif code == "generation":
                parts.append(("generation", parse_block("endgeneration")[0]))
            elif code.split() == ["for", "message", "in", "messages"]:
                parts.append(("for", parse_block("endfor")[0]))
            else:
                raise ValueError(f"Unexpected tag {tag}")
        if end_tags:
            raise ValueError(f"The template ends before {end_tags[-1]}")
        return ("output", *parts), "", ""

    def parse_conditional(condition: str) -> Node:
        then, end_tag, argument = parse_block("elif", "else", "endif")
        if end_tag == "elif":
            otherwise = parse_conditional(argument)
        else:
            otherwise = parse_block("endif")[0] if end_tag == "else" else ("output",)
        return "if", parse_expr(condition), then, otherwise

    return parse_block()[0]


def fold_constants(node: Node, constants: Mapping[str, str | int]) -> Node:
    """Evaluate constant expressions, drop dead branches and merge adjacent text."""
    match node:
        case "name", name if name in constants:
            return "constant", constants[name]
        case "apply", function, *operands:
            operands = [fold_constants(operand, constants) for operand in operands]
            if all(operand[0] == "constant" for operand in operands):
                return "constant", function(*(value for _, value in operands))
            return "apply", function, *operands
        case "if", *children:
            condition, then, otherwise = (
                fold_constants(child, constants) for child in children
            )
            if condition[0] == "constant":
                return then if condition[1] else otherwise
            return "if", condition, then, otherwise
        case ("generation" | "for") as node_type, body:
            return node_type, fold_constants(body, constants)
        case "output", *children:
            parts = []
            for folded in (fold_constants(child, constants) for child in children):
                for part in folded[1:] if folded[0] == "output" else [folded]:
                    if part[0] == "constant" and parts and parts[-1][0] == "constant":
                        parts[-1] = "constant", f"{parts[-1][1]}{part[1]}"
                    elif part != ("constant", ""):
                        parts.append(part)
            return "output", *parts
    return node


def _compile_node(node: Node, fields: set[str]) -> Callable[[Mapping], object]:
    """Compile a node into a closure that evaluates it for one turn.

    Expression nodes return their value. Output nodes return a list of (text, in_loss) pairs.
    """
    match node:
        case "constant", value:
            return lambda context: value
        case "name", name:
            if name not in fields:
                raise ValueError(f"Unknown name in the template: {name}")
            return operator.itemgetter(name)
        case "apply", function, *children:
            operands = [_compile_node(child, fields) for child in children]
            return lambda context: function(*[operand(context) for operand in operands])
        case "if", *children:
            condition, then, otherwise = (
                _compile_node(child, fields) for child in children
            )
            return lambda context: (
                then(context) if condition(context) else otherwise(context)
            )
        case "generation", child:
            body = _compile_node(child, fields)
            return lambda context: [(text, True) for text, _ in body(context)]
        case "output", *children:
            parts = [_compile_node(child, fields) for child in children]

            def render_output(context: Mapping) -> list[tuple[str, bool]]:
                segments = []
                for part in parts:
                    value = part(context)
                    segments += (
                        value if isinstance(value, list) else [(str(value), False)]
                    )
                return segments

            return render_output
    raise ValueError(
        "A template needs exactly one loop over messages, at its top level"
    )


@dataclass(frozen=True)
class ChatTemplate:
    """A compiled template, with closures that render the opening, each turn and the closing."""

    opening: Callable
    turn: Callable
    closing: Callable
    needs_escape: re.Pattern

    def escape(self, text: str) -> str:
        """Escape each control token by inserting a backslash after its first character.

        Backslashes are doubled, so ``unescape`` can restore any text.
        """
        return self.needs_escape.sub(r"\g<0>\\", text)

    def render(
        self, role: str, text: str, index: int, is_last: bool
    ) -> list[tuple[str, bool]]:
        """Render one turn as (text, in_loss) segments.

        The first turn includes the template's opening, and the last turn includes its closing.
        """
        context = {
            "message.role": self.escape(role),
            "message.text": self.escape(text),
            "loop.index0": index,
            "loop.first": index == 0,
            "loop.last": is_last,
        }
        opening = self.opening({}) if index == 0 else []
        return opening + self.turn(context) + (self.closing({}) if is_last else [])


def unescape(text: str) -> str:
    """Undo ``ChatTemplate.escape``."""
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def compile_template(
    source: str = INSTRUCTION_TEMPLATE,
    constants: Mapping[str, str | int] = INSTRUCTION_CONSTANTS,
    control_tokens: Sequence[str] = INSTRUCTION_CONTROL_TOKENS,
) -> ChatTemplate:
    """Compile a template. ``control_tokens`` are reserved for it and escaped in messages."""
    if any(len(token) < 2 or "\\" in token for token in control_tokens):
        raise ValueError(
            "A control string needs two or more characters and no backslash"
        )
    _, *parts = fold_constants(parse_template(source), constants)
    loop_indices = [i for i, part in enumerate(parts) if part[0] == "for"]
    if len(loop_indices) != 1:
        raise ValueError(
            "A template needs exactly one loop over messages, at its top level"
        )
    patterns = [
        f"{re.escape(token[0])}(?={re.escape(token[1:])})" for token in control_tokens
    ]
    return ChatTemplate(
        opening=_compile_node(("output", *parts[: loop_indices[0]]), set()),
        turn=_compile_node(parts[loop_indices[0]][1], TURN_FIELDS),
        closing=_compile_node(("output", *parts[loop_indices[0] + 1 :]), set()),
        needs_escape=re.compile("|".join([r"\\", *patterns])),
    )


def _rank_skewed_turns(
    df: DataFrame, order: Sequence[Column], run_size: int
) -> DataFrame:
    """Add ``place``, a zero-based row number per ``part``, and repartition into fixed-size runs.

    Duplicate rows are collapsed for ranking and only exploded again after the repartition.
    """
    deduped_df = df.groupBy(*df.columns).agg(count("*").alias("copies"))
    ranked_df = with_running_sum(deduped_df, "stop", col("copies"), order, ["part"])
    first = col("stop") - col("copies")
    last = col("stop") - 1
    run = col("run")
    run_ids = sequence(floor(first / run_size), floor(last / run_size))
    indices = sequence(
        greatest(first, run * run_size), least(last, (run + 1) * run_size - 1)
    )
    # Set the partition count explicitly, or AQE would coalesce the small deduplicated partitions.
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        ranked_df.withColumn("run", explode(run_ids))
        .repartition(n_partitions, "part", "run")
        .select(*df.columns, explode(indices).alias("place"))
    )


def render_conversations(
    turns_df: DataFrame,
    template: ChatTemplate,
    turns_per_part: int = 256,
    parts_per_run: int = 16,
) -> DataFrame:
    """Render the rows (``conv_id``, ``turn``, ``role``, ``text``) of each conversation in order.

    Returns ``conv_id``, ``first_turn``, ``n_turns``, ``total_turns``, ``text``, ``loss_spans`` (the
    [start, end) code point offsets of the text in ``generation`` blocks) and ``is_whole``. A
    conversation whose turn numbers cross a multiple of ``turns_per_part`` is split into parts,
    which are rendered in parallel and returned as separate rows with ``is_whole`` false.
    Concatenate them by ``first_turn`` to get the full text. If null or duplicate turn numbers skew
    one turn range beyond ``turns_per_part * parts_per_run`` rows, it is distributed across tasks
    in runs of ``parts_per_run`` parts.

    A null text or role is treated as empty, and text is never truncated. Null turn numbers sort
    last, ties are broken by role and text, and duplicate rows are all rendered. Rows with a null
    id form one conversation. Other columns are ignored, and empty input gives empty output.
    """
    ensure_checkpoint_dir(turns_df.sparkSession)
    bucket = coalesce(floor(col("turn") / turns_per_part), lit(2**63 - 1))
    keyed_df = turns_df.select(
        # Wrapping the join key in a struct makes the join null-safe.
        struct(col("conv_id").cast("long").alias("id"), bucket.alias("stretch")).alias(
            "part"
        ),
        "turn",
        coalesce("role", lit("")).alias("role"),
        coalesce("text", lit("")).alias("text"),
    )
    conv_window = Window.partitionBy("part.id")
    turn_offset = F.sum("count").over(conv_window.orderBy("part.stretch")) - col(
        "count"
    )
    parts_df = (
        keyed_df.groupBy("part")
        .count()
        .withColumns({"before": turn_offset, "total": F.sum("count").over(conv_window)})
        .checkpoint()
    )
    order = [asc_nulls_last("turn"), asc("role"), asc("text")]
    part_window = Window.partitionBy("part").orderBy(*order)

    def render_part(rows: list[dict]) -> tuple:
        texts, loss_spans, offset = [], [], 0
        for row in rows:
            is_last = row["index"] == row["total"] - 1
            for text, in_loss in template.render(
                row["role"], row["text"], row["index"], is_last
            ):
                if in_loss and text:
                    loss_spans.append((offset, offset + len(text)))
                texts.append(text)
                offset += len(text)
        first = rows[0]
        return (
            first["id"],
            first["index"],
            len(rows),
            first["total"],
            "".join(texts),
            loss_spans,
        )

    def render_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        int_fields = dict.fromkeys(
            ["conv_id", "first_turn", "n_turns", "total_turns"], "int64"
        )
        spans_type = pa.list_(pa.struct({"start": "int64", "end": "int64"}))
        part_type = pa.struct(int_fields | {"text": "string", "loss_spans": spans_type})
        buf = []
        for batch in batches:
            rendered = []
            for row in batch.to_pylist():
                is_next = buf and (row["id"], row["index"]) == (
                    buf[-1]["id"],
                    buf[-1]["index"] + 1,
                )
                if buf and (not is_next or row["place"] % turns_per_part == 0):
                    rendered.append(render_part(buf))
                    buf = []
                buf.append(row)
            yield pa.RecordBatch.from_struct_array(pa.array(rendered, part_type))
        if buf:
            yield pa.RecordBatch.from_struct_array(
                pa.array([render_part(buf)], part_type)
            )

    def render_ranked(ranked_df: DataFrame, is_whole: bool) -> DataFrame:
        return (
            ranked_df.withColumn("index", col("before") + col("place"))
            .select("part.id", "index", "place", "total", "role", "text")
            .sortWithinPartitions("id", "index")
            .mapInArrow(
                render_batches,
                "conv_id long, first_turn long, n_turns long, total_turns long, text string,"
                " loss_spans array<struct<start: long, end: long>>",
            )
            .withColumn("is_whole", lit(is_whole))
        )

    def rank_turns(part_filter: Column) -> DataFrame:
        filtered_df = keyed_df.join(parts_df.filter(part_filter), "part")
        return filtered_df.withColumn("place", row_number().over(part_window) - 1)

    run_size = turns_per_part * parts_per_run
    is_single_part = (col("count") == col("total")) & (col("total") <= turns_per_part)
    is_skewed = col("count") > run_size
    # Render whole and split conversations separately so an is_whole filter can prune either branch.
    whole_df = render_ranked(rank_turns(is_single_part), True)
    result_df = whole_df.unionByName(
        render_ranked(rank_turns(~is_single_part & ~is_skewed), False)
    )
    if parts_df.filter(is_skewed).isEmpty():
        return result_df
    skewed_df = _rank_skewed_turns(
        keyed_df.join(parts_df.filter(is_skewed), "part"), order, run_size
    )
    return result_df.unionByName(render_ranked(skewed_df, False))


def audit_conversations(formatted_df: DataFrame) -> DataFrame:
    """Parse instruction-formatted conversations back into turns to check for data loss.

    Returns per ``conv_id`` the ``n_turns`` found by their control tokens, ``turns_sha256`` over
    each role and text followed by a newline, ``loss_chars`` and ``loss_sha256`` of the unescaped
    text under the loss mask, and ``formatted_chars``. A digest cannot be computed in parallel, so
    the parts of a long conversation stream through one task, a row at a time.
    """

    def audit(conv_id: int | None, parts: Iterator[dict]) -> tuple:
        turns_digest = hashlib.sha256()
        loss_digest = hashlib.sha256()
        n_turns = loss_chars = formatted_chars = 0
        for part in parts:
            formatted_chars += len(part["text"])
            for turn in INSTRUCTION_TURN_PATTERN.finditer(part["text"]):
                role = turn["role"] if turn.lastgroup == "text" else turn.lastgroup
                turns_digest.update(
                    unescape(f"{role}\n{turn[turn.lastgroup]}\n").encode()
                )
                n_turns += 1
            for span in part["loss_spans"]:
                loss_text = unescape(part["text"][span["start"] : span["end"]])
                loss_digest.update(loss_text.encode())
                loss_chars += len(loss_text)
        turns_sha256 = turns_digest.hexdigest()
        loss_sha256 = loss_digest.hexdigest()
        return conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars

    output_fields = {
        "conv_id": "int64",
        "n_turns": "int64",
        "turns_sha256": "string",
        "loss_chars": "int64",
        "loss_sha256": "string",
        "formatted_chars": "int64",
    }

    def audit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (part for batch in batches for part in batch.to_pylist())
        audits = (
            audit(*group) for group in groupby(parts, operator.itemgetter("conv_id"))
        )
        while rows := list(islice(audits, ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_struct_array(
                pa.array(rows, pa.struct(output_fields))
            )

    is_whole = col("is_whole")
    multipart_df = formatted_df.filter(~is_whole).repartition("conv_id")
    return (
        formatted_df.filter(is_whole)
        .unionByName(multipart_df.sortWithinPartitions("conv_id", "first_turn"))
        .mapInArrow(
            audit_batches,
            "conv_id long, n_turns long, turns_sha256 string, loss_chars long,"
            " loss_sha256 string, formatted_chars long",
        )
    )


def format_conversations(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Render all conversations in the instruction format and return their audit results.

    If ``output_dir`` is set, the conversations are written there and read back for the audit.
    """
    turns_df = spark.read.parquet(f"{input_dir}/conversations.parquet")
    formatted_df = render_conversations(turns_df, compile_template())
    if output_dir:
        formatted_df.write.mode("overwrite").parquet(
            f"{output_dir}/formatted_conversations"
        )
        formatted_df = spark.read.parquet(f"{output_dir}/formatted_conversations")
    return audit_conversations(formatted_df)
