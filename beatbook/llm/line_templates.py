"""Template-based boilerplate line removal, using only DataFrame functions.

Lines are parsed like log lines, with a fixed-depth parse tree (He, Zhu, Zheng and Lyu, 2017). Variable fields such as
numbers, dates and addresses are masked; the first level of the tree is a line's token count, and the next levels are
its leading tokens. Within a leaf, tokens that vary between lines also become wildcards, so that
``Posted by Ann on 3/4/2024`` and ``Posted by Bob on 5/6/2025`` share the template ``Posted by <*> on <*>``.

An online log parser infers variable tokens in arrival order. This module uses counts aggregated over the whole leaf,
so results are the same on any cluster, and even a skewed leaf with a third of all lines is never held in one task.
"""

import operator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatbook.llm.documents import bind_once, packed, row_key, unpack_rows
from beatbook.llm.steps import stored, stored_step

WILDCARD = "<*>"

# Whitespace within a line, other than a single space.
_IRREGULAR_WHITESPACE = ("  ", "\t", "\v", "\f", "\r")
# A variable field is a token of visible ASCII characters that contains a digit, an at sign or a slash.
_VARIABLE_FIELD_PATTERN = r"(?<![^ ])[!-~&&[^0-9@/]]*+[0-9@/][!-~]*+(?![^ ])"


@dataclass(frozen=True)
class TemplateRules:
    """Template detection settings. A template is recurring if it appears in at least ``min_documents`` distinct texts.

    Lines can share a template only if their first ``leading_tokens`` tokens match after masking. ``similarity`` is
    the minimum fraction of a line's tokens retained in its template.
    """

    min_documents: int = 5
    leading_tokens: int = 2
    similarity: float = 0.7

    def __post_init__(self):
        if (
            self.min_documents < 2
            or self.leading_tokens < 0
            or not 0 < self.similarity <= 1
        ):
            raise ValueError(
                "need min_documents >= 2, leading_tokens >= 0 and 0 < similarity <= 1"
            )


def drop_template_lines(
    docs: DataFrame,
    rules: TemplateRules = TemplateRules(),
    count_as: str | None = "n_dropped_lines",
) -> DataFrame:
    """Remove lines matching a recurring template from ``text``, and add their count in column ``count_as`` if set.

    Lines are split on ``\\n``, and remaining lines are preserved byte for byte. Blank lines are always kept. Lines
    with only variable fields are not masked, so numeric tables do not collapse into one template. Duplicate texts
    count once and are left to document deduplication. Every row is returned: a null text stays null, and a text
    containing only boilerplate becomes empty.
    """
    rows = packed(docs, key=row_key()).join(_lines_to_drop(docs, rules), "key", "left")
    rows = rows.withColumn("text", F.col("row.text"))

    def join_kept_lines(lines: Column) -> Column:
        kept_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), "dropped"
        )
        return F.array_join(
            F.transform(kept_indices, lambda line_no: lines[line_no]), "\n"
        )

    text = F.when(F.col("dropped").isNull(), F.col("text")).otherwise(
        bind_once(F.split("text", "\n"), join_kept_lines)
    )
    count_column = {count_as: F.zeroifnull(F.array_size("dropped"))} if count_as else {}
    return unpack_rows(rows, text=text, **count_column)


def find_recurring_templates(
    docs: DataFrame, rules: TemplateRules = TemplateRules()
) -> DataFrame:
    """Return each ``template`` that `drop_template_lines` removes, with ``texts`` and ``lines`` counts for review."""
    return _count_recurring_templates(_templated_lines(docs, rules), rules)


@stored_step
def _lines_to_drop(docs: DataFrame, rules: TemplateRules) -> DataFrame:
    lines = _templated_lines(docs, rules)
    recurring = stored(
        _count_recurring_templates(lines, rules).select("template"), "recurring"
    )
    return (
        lines.join(recurring, "template", "left_semi")
        .groupBy("key")
        .agg(F.collect_set("line_no").alias("dropped"))
    )


def _count_recurring_templates(lines: DataFrame, rules: TemplateRules) -> DataFrame:
    counts = lines.groupBy("template").agg(
        F.count_distinct("text_hash").alias("texts"), F.count("*").alias("lines")
    )
    return counts.filter(F.col("texts") >= rules.min_documents)


@stored_step
def _templated_lines(docs: DataFrame, rules: TemplateRules) -> DataFrame:
    """Return lines whose template could recur. The first pass shuffles only hashes to prune infrequent leaves."""
    texts = docs.select(
        row_key().alias("key"), F.xxhash64("text").alias("text_hash"), "text"
    )
    lines = texts.select(
        "key", "text_hash", F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    )
    lines = lines.filter(F.col("line").rlike(r"\S")).withColumn(
        "line", _normalise_whitespace(F.col("line"))
    )
    n_spaces = F.octet_length("line") - F.octet_length(F.replace("line", F.lit(" ")))
    prefix = F.regexp_replace(
        F.substring_index("line", " ", rules.leading_tokens),
        _VARIABLE_FIELD_PATTERN,
        WILDCARD,
    )
    lines = lines.withColumn("leaf", F.xxhash64(n_spaces + 1, prefix))

    text_count = F.count_distinct("text_hash").alias("texts")
    frequent_leaves = (
        lines.groupBy("leaf")
        .agg(text_count)
        .filter(F.col("texts") >= rules.min_documents)
    )
    candidates = lines.join(
        stored(frequent_leaves.select("leaf"), "leaves"), "leaf", "left_semi"
    )
    candidates = stored(
        candidates.withColumn("shape", _mask_fields(F.col("line"))).drop("line"),
        "candidates",
    )
    candidates = candidates.withColumn("shape_hash", F.xxhash64("shape"))
    masked_lines = stored(
        candidates.groupBy("leaf", "shape_hash", "shape").agg(text_count), "shapes"
    )
    templates = stored(_infer_templates(masked_lines, rules), "templates")
    return candidates.join(templates, ["leaf", "shape_hash"]).select(
        "key", "text_hash", "line_no", "template"
    )


def _normalise_whitespace(line: Column) -> Column:
    """Collapse and trim whitespace. Most lines are already normalised, so a cheap substring check guards the regex."""
    is_irregular = reduce(operator.or_, map(line.contains, _IRREGULAR_WHITESPACE))
    return F.trim(
        F.when(is_irregular, F.regexp_replace(line, r"\s+", " ")).otherwise(line)
    )


def _mask_fields(line: Column) -> Column:
    """Replace variable fields with wildcards, unless no letters would remain."""
    masked = F.regexp_replace(line, _VARIABLE_FIELD_PATTERN, WILDCARD)
    return bind_once(
        masked,
        lambda masked_line: F.when(masked_line.rlike(r"\p{L}"), masked_line).otherwise(
            line
        ),
    )


def _infer_templates(masked_lines: DataFrame, rules: TemplateRules) -> DataFrame:
    """Infer a ``template`` for each masked line (``shape``) that is similar enough to the others in its leaf.

    A token's support is its frequency at that position within the leaf. The top ``similarity`` fraction of a line's
    tokens, ranked by support, is always kept. Tokens with at most half the minimum support of those become wildcards.
    """
    tokens = masked_lines.select(
        "leaf",
        "shape_hash",
        "texts",
        F.posexplode(F.split("shape", " ")).alias("place", "token"),
    )
    slots = tokens.withColumn("slot", F.xxhash64("leaf", "place", "token"))
    support = slots.groupBy("slot").agg(F.sum("texts").alias("support"))
    with_support = slots.join(
        stored(support.filter(F.col("support") >= rules.min_documents), "support"),
        "slot",
        "left",
    )
    token = F.struct("place", "token", F.coalesce("support", F.lit(0)).alias("support"))
    lines = with_support.groupBy("leaf", "shape_hash").agg(
        F.sort_array(F.collect_list(token)).alias("tokens")
    )

    top_k = F.ceil(
        F.size("tokens") * F.lit(rules.similarity).cast("decimal(7, 6)")
    ).cast("int")
    kth_support = F.element_at(F.sort_array("tokens.support", asc=False), top_k)

    def mask_variable_token(token: Column) -> Column:
        return F.when(
            2 * token["support"] > F.col("weakest"), token["token"]
        ).otherwise(WILDCARD)

    return (
        lines.withColumn("weakest", kth_support)
        .filter(F.col("weakest") > 0)
        .select(
            "leaf",
            "shape_hash",
            F.array_join(F.transform("tokens", mask_variable_token), " ").alias(
                "template"
            ),
        )
    )
