"""Extract the main text of web pages using their line-block distribution (Chen, 2010).

Stripping the markup turns a page into a sequence of lines, with blank lines at layout boundaries. Text lengths are
summed over a sliding window of lines. The sum rises where a text body begins and drops to zero where it ends. The
highest-scoring body is selected as the article, along with any other bodies that belong to it.
"""

from __future__ import annotations

from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from buyerscope.functions.sql import literal
from buyerscope.llm.frames import evaluate_once, sanitize_text
from buyerscope.llm.markup import Line, strip_markup
from buyerscope.llm.words import chunk_texts

_LINES_SCHEMA = "array<struct<text: string, weight: int, gap: int, article: int, is_title: boolean, run: int>>"
_LINE_ARROW_TYPE = pa.struct(
    dict(
        text=pa.string(),
        weight=pa.int32(),
        gap=pa.int32(),
        article=pa.int32(),
        is_title=pa.bool_(),
        run=pa.int32(),
    )
)

# Score multiplier, applied once if a body contains the page title and again if it is marked up as an article. It helps
# select the main body and never raises the threshold for keeping the others.
_PREFERENCE = 4


def extract_main_text(
    pages: DataFrame, *, window: int = 3, min_peak: int = 80, min_share: float = 0.3
) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` of ``html`` for every row, without deduplicating or shuffling.

    Character references are decoded, whitespace within a block is collapsed to one space, and blocks are joined by two
    newlines. A page that is null, empty or only boilerplate such as menus yields empty text. Malformed markup is parsed
    on a best-effort basis. Ties for the main body go to the first one. Other columns are ignored.

    Bodies separated from a kept body only by container boundaries are kept too, regardless of length. Top-level
    containers are treated as page layout instead, unless they are sections, follow the title, or each start with a
    heading.

    Args:
        window: Window size in lines. This many consecutive lines that are blank or mostly links end a body.
        min_peak: The window sum an additional body must reach, unless it continues a kept body or is in the same
            article.
        min_share: The minimum size of such a body, as a fraction of the main body's text.
    """

    def parse_lines(texts: pa.Array) -> pa.Array:
        parsed = (
            [_assign_run_ids(strip_markup(page), window) for page in chunk.to_pylist()]
            for chunk in chunk_texts(texts)
        )
        return pa.concat_arrays(
            [pa.array(chunk, pa.list_(_LINE_ARROW_TYPE)) for chunk in parsed]
        )

    # Entering or leaving one container does not end a body; moving to the next or crossing an article boundary does.
    n_blanks = (
        f"IF(line.gap > 1 OR line.article != get(lines, at - 1).article, {window}, 0)"
    )
    padded_indices = f"flatten(transform(lines, (line, at) -> array_repeat(-1, {n_blanks}) || array(at)))"
    window_sum = " + ".join(
        f"coalesce(get(lengths, at - {lag}), 0)" for lag in range(window)
    )
    starts_body = "sums[at] > 0 AND coalesce(get(sums, at - 1), 0) = 0"
    ends_body = "sums[at] > 0 AND coalesce(get(sums, at + 1), 0) = 0"
    body_lines = (
        f"slice(lines, rows[rise] + 1, rows[dive - {window - 1}] - rows[rise] + 1)"
    )
    has_title = "exists(held, line -> line.is_title)"
    text_length = "aggregate(held, 0D, (mass, line) -> mass + line.weight)"
    body_stats = f"""named_struct(
        'declared', {has_title} AND held[0].article > 0,
        'weight', {text_length} * IF({has_title}, {_PREFERENCE}, 1) * IF(held[0].article > 0, {_PREFERENCE}, 1),
        'lead', -nth,
        'titled', {has_title},
        'mass', {text_length},
        'run', held[0].run,
        'article', held[0].article,
        'peak', array_max(slice(sums, surges[nth] + 1, dives[nth] - surges[nth] + 1)))"""
    same_article = "body.article > 0 AND body.article = main.article"
    share = "greatest(body.mass / main.mass, body.weight / main.weight)"
    meets_thresholds = f"NOT main.declared AND body.peak >= {min_peak} AND {share} >= {literal(float(min_share))}"
    is_main_title = "body.titled AND NOT main.titled AND body.lead = main.lead + 1"
    is_content = (
        f"body = main OR {same_article} OR {is_main_title} OR {meets_thresholds}"
    )
    in_kept_run = "array_contains(kept_runs, body.run)"
    content_texts = f"zip_with(bodies, stretches, (body, held) -> IF({is_content} OR {in_kept_run}, held.text, array()))"
    return evaluate_once(
        pages.select(
            "page_id",
            "url",
            arrow_udf(parse_lines, _LINES_SCHEMA)(sanitize_text("html")).alias("lines"),
        ),
        rows=f"{padded_indices} || array_repeat(-1, {window})",
        lengths="transform(rows, at -> coalesce(get(lines, at).weight, 0))",
        sums=f"transform(lengths, (own, at) -> {window_sum})",
        surges=f"filter(sequence(0, size(sums) - 1), at -> {starts_body})",
        dives=f"filter(sequence(0, size(sums) - 1), at -> {ends_body})",
        stretches=f"zip_with(surges, dives, (rise, dive) -> {body_lines})",
        bodies=f"transform(stretches, (held, nth) -> {body_stats})",
        main="array_max(bodies)",
        kept_runs=f"array_distinct(transform(filter(bodies, body -> {is_content}), body -> body.run))",
    ).selectExpr(
        "page_id", "url", f"array_join(flatten({content_texts}), '\\n\\n') AS text"
    )


def _assign_run_ids(lines: list[Line], window: int) -> list[tuple]:
    """Tag each line with a run id. A run ends at a list of links, an article boundary or a layout break.

    If the first layout break after the title leads to another top-level container, those containers are treated as
    sections of the same article.
    """
    records, run_id, n_link_lines = [], 0, 0
    seen_title = seen_heading = seen_break_after_title = is_multi_section = False
    for previous, line in pairwise(lines[:1] + lines):
        is_layout_break = line.gap > 1 and line is not previous
        changes_container = is_layout_break and line.part != previous.part
        is_multi_section |= (
            changes_container and seen_title and not seen_break_after_title
        )
        seen_break_after_title |= is_layout_break and seen_title
        ends_run = (
            changes_container
            and not is_multi_section
            and not (seen_heading and line.is_heading)
        )
        if ends_run or n_link_lines >= window or line.article != previous.article:
            run_id += 1
            seen_title = seen_heading = seen_break_after_title = is_multi_section = (
                False
            )
        seen_title |= line.is_title
        seen_heading |= line.is_heading
        n_link_lines = 0 if line.weight else n_link_lines + 1
        records.append(
            (line.text, line.weight, line.gap, line.article, line.is_title, run_id)
        )
    return records
