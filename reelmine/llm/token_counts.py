"""Token counts per document field or section.

Encoding sections separately produces different tokens from those the model sees, because tokens
merge across boundaries. Instead, each document is encoded once and tokens are attributed by offset.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmine.llm.kernels.sections import count_by_section
from reelmine.llm.text import sanitize_text
from reelmine.llm.tokenization import broadcast_tokenizer

# A token that crosses a boundary is attributed to the section containing its first character, its
# last character, or most of its characters (ties go to the earlier section).
ATTRIBUTION_RULES = ("first", "last", "most")

_REMAINDER_SECTION = "struct(string(NULL) AS name, 2147483647L AS length)"


def count_tokens(
    docs: DataFrame,
    sections: Column,
    rule: str = "most",
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Count the tokens of each `text`, and attribute each one to exactly one section by `rule`.

    `sections` is an array of `name, length` structs describing consecutive parts of the text, with
    lengths in code points. Any remaining text forms a final section with a null name.

    Returns `doc_id`, `n_tokens`, `n_crossing` (tokens that cross a boundary) and `sections`, as
    `name, length, n_tokens`, for every row. Null text is treated as empty, a null array as no
    sections, and a null or negative length as 0. Sections are truncated at the end of the text.
    Duplicate rows are counted separately, and other columns are ignored. Each text must fit in one
    worker's memory. Empty input produces no rows.
    """
    if rule not in ATTRIBUTION_RULES:
        raise ValueError(f"the rule must be one of {ATTRIBUTION_RULES}, not {rule!r}")
    model = broadcast_tokenizer(docs.sparkSession, tokenizer_path)
    cleaned = F.transform(
        sections,
        lambda s: _section(s["name"].cast("string"), F.greatest(s["length"], F.lit(0))),
    )
    token_counts = docs.select(
        F.expr("bigint(doc_id) AS doc_id"),
        sanitize_text("text").alias("text"),
        F.array_append(
            F.coalesce(cleaned, F.array()), F.expr(_REMAINDER_SECTION)
        ).alias("sections"),
    ).mapInArrow(
        partial(count_by_section, model=model, rule=rule),
        "doc_id bigint, n_tokens bigint, n_crossing bigint,"
        "sections array<struct<name string, length bigint, n_tokens bigint>>",
    )
    section_count_sql = "size(sections) - int(element_at(sections, -1).length = 0)"
    return token_counts.withColumn(
        "sections", F.expr(f"slice(sections, 1, {section_count_sql})")
    )


def count_field_tokens(
    records: DataFrame, fields: Sequence[str], separator: str = "\n", **options: str
) -> DataFrame:
    """Concatenate each record's `fields` with `separator` and apply `count_tokens`.

    Each section is named after its field and includes the separator that follows it. Null fields
    are treated as empty.
    """
    parts = [F.concat(sanitize_text(field), F.lit(separator)) for field in fields[:-1]]
    parts.append(sanitize_text(fields[-1]))
    sections = [
        _section(F.lit(field), F.length(part)) for field, part in zip(fields, parts)
    ]
    docs = records.select(
        "doc_id", F.concat(*parts).alias("text"), F.array(sections).alias("all")
    )
    return count_tokens(docs, F.col("all"), **options)


def lead_and_paragraphs(text: Column | str) -> Column:
    """Split prose into a `lead` section (the first sentence) and a `body` per remaining line.

    The lead includes its trailing spaces, and each line includes its newline.
    """
    text = sanitize_text(text)
    lead_length = F.length(F.regexp_extract(text, r"^[^.!?\n]*[.!?]* *\n?", 0))
    lines = F.split(F.substr(text, lead_length + 1), "\n")
    body = F.transform(lines, lambda line: _section(F.lit("body"), F.length(line) + 1))
    return F.array_prepend(body, _section(F.lit("lead"), lead_length))


def _section(name: Column, length: Column) -> Column:
    return F.struct(name.alias("name"), length.cast("bigint").alias("length"))
