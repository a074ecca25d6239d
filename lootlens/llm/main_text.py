"""Extract the main text of web pages, selecting content containers by per-host voting.

Scoring a page in isolation can pick the wrong container, for example when a short article sits beside a long teaser.
Pages on a site share templates, so each page votes for the path of its best container against each of its other paths.
Each pair of paths is decided only by the pages that contain both, and text is extracted from the winning path. A rare
template is therefore never outvoted by a common one that lacks its container, however many pages use the latter.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    create_map,
    explode,
    get,
    inline,
    lit,
    map_from_entries,
    max_by,
    regexp_extract_all,
    sha2,
    size,
    struct,
    to_json,
    unhex,
)

from lootlens.llm.batches import Batches, map_batches, slice_batches, sanitize_text
from lootlens.llm.html_outline import PageParser
from lootlens.llm.page_layout import PageLayout, hash_paths
from lootlens.llm.url_lists import url_host
from lootlens.operators.frames import broadcast_if_small, union_by_name
from lootlens.runtime import checkpointed

_OUTLINE_FIELDS = {
    "steps": pa.list_(pa.string()),
    "parents": pa.list_(pa.int32()),
    "ballot": pa.list_(pa.int32()),
}
# Compare exact paths first, then fall back to paths without the CSS classes that vary within the host.
_PATH_VARIANTS = ("exact", "general")


def page_outlines(pages: DataFrame) -> DataFrame:
    """Return each page's voting inputs: its ``host``, best ``path`` and :meth:`PageLayout.outline`.

    Pages missing any of these are dropped. ``page`` is a digest of the host and the HTML, since ids may be null or
    duplicated.
    """

    def parse_outlines(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "html"):
            parser, outline_type = PageParser(), pa.struct(_OUTLINE_FIELDS)
            layouts = (
                PageLayout(*parser.read(html)) for html in batch["html"].to_pylist()
            )
            paths, outlines = zip(
                *((layout.best_path(), layout.outline()) for layout in layouts)
            )
            arrays = {
                "path": pa.array(paths, pa.string()),
                "outline": pa.array(outlines, outline_type),
            }
            yield pa.record_batch(
                {"host": batch["host"], "page": batch["page"], **arrays}
            )

    valid_pages = _add_page_keys(pages).select("host", "page", "html").dropna()
    outline_ddl = (
        "outline STRUCT<steps: ARRAY<STRING>, parents: ARRAY<INT>, ballot: ARRAY<INT>>"
    )
    return map_batches(
        valid_pages,
        parse_outlines,
        f"host STRING, page BINARY, path STRING, {outline_ddl}",
    ).dropna()


def count_host_path_votes(pages: DataFrame) -> DataFrame:
    """Count ``votes`` per ``host`` and ``path``: the number of pages whose best container is at that path."""
    return page_outlines(pages).groupBy("host", "path").agg(count("*").alias("votes"))


def extract_main_text(
    pages: DataFrame, previous_outlines: DataFrame | None = None
) -> DataFrame:
    """Return each page's ``page_id``, ``url``, main ``text`` and the ``path`` it was extracted from.

    The text consists of the article's blocks in page order, joined by blank lines, with character references decoded
    and whitespace collapsed. Pages with null ``html`` or no article get empty text and a null ``path``. A page with no
    host or a tied vote falls back to its own best container. ``previous_outlines``, the :func:`page_outlines` of an
    earlier crawl, also count as votes. Duplicate rows are preserved and each one votes; other columns are ignored.
    """

    def extract_batches(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "html"):
            parser, rows = PageParser(), zip(
                batch["html"].to_pylist(), batch["winner"].to_pylist()
            )
            texts, paths = zip(
                *(
                    PageLayout(*parser.read(html)).extract(winner)
                    for html, winner in rows
                )
            )
            arrays = [pa.array(column, pa.string()) for column in (texts, paths)]
            yield pa.record_batch(
                [batch["page_id"], batch["url"], *arrays],
                ["page_id", "url", "text", "path"],
            )

    outlines = checkpointed(page_outlines(pages))
    template_key = _digest(to_json(struct("host", "outline")))
    all_outlines = (
        outlines
        if previous_outlines is None
        else union_by_name(outlines, previous_outlines)
    )
    templates = (
        all_outlines.groupBy("host", "outline")
        .agg(count("*").alias("pages"))
        .withColumn("template", template_key)
    )
    template_overrides = _find_path_overrides(
        checkpointed(_build_path_comparisons(checkpointed(templates)))
    )
    # Most pages keep their own best path, so only the overrides need to be joined back.
    page_overrides = (
        outlines.withColumn("template", template_key)
        .join(template_overrides, "template")
        .select("page", "winner")
        .distinct()
    )
    rows = (
        _add_page_keys(pages)
        .join(broadcast_if_small(page_overrides), "page", "left")
        .drop("host", "page")
    )
    return map_batches(
        rows, extract_batches, "page_id BIGINT, url STRING, text STRING, path STRING"
    )


def generalise_step(step: str, class_counts: dict[str, int]) -> str:
    """Drop a path step's CSS classes that appear on at most half as many host pages as its most common class."""
    tag, *classes = step.split(".")
    max_count = max(map(class_counts.get, classes), default=0)
    return ".".join(
        [tag, *(name for name in classes if 2 * class_counts[name] > max_count)]
    )


def _build_path_comparisons(templates: DataFrame) -> DataFrame:
    """Pair each template's ``chosen`` path with every ``rival``, in both path variants, keeping its ``pages`` count."""

    def add_path_hashes(batches: Batches) -> Batches:
        for batch in batches:
            paths = []
            for outline, class_counts in zip(
                batch["outline"].to_pylist(), map(dict, batch["uses"].to_pylist())
            ):
                steps, parents, candidate_indices = outline.values()
                variant_hashes = hash_paths(steps, parents), hash_paths(
                    [generalise_step(step, class_counts) for step in steps], parents
                )
                paths.append(
                    [
                        tuple(hashes[index] for hashes in variant_hashes)
                        for index in candidate_indices
                    ]
                )
            paths_type = pa.list_(pa.struct(dict.fromkeys(_PATH_VARIANTS, pa.int64())))
            yield batch.select(["host", "template", "pages"]).append_column(
                "paths", pa.array(paths, paths_type)
            )

    class_names = array_distinct(
        regexp_extract_all(array_join("outline.steps", " "), lit(r"\.([^. ]*)"))
    )
    classes = templates.select(
        "host", "template", "pages", explode(class_names).alias("name")
    )
    class_usage = broadcast_if_small(
        classes.groupBy("host", "name").agg(F.sum("pages").alias("uses"))
    )
    usage_map = map_from_entries(collect_list(struct("name", "uses"))).alias("uses")
    with_usage = templates.join(
        classes.join(class_usage, ["host", "name"]).groupBy("template").agg(usage_map),
        "template",
        "left",
    )
    schema = "host STRING, template BINARY, pages BIGINT, paths ARRAY<STRUCT<exact: BIGINT, general: BIGINT>>"
    candidates = map_batches(
        with_usage.withColumn("uses", coalesce("uses", create_map())),
        add_path_hashes,
        schema,
    )
    alternatives = explode(F.slice("paths", 2, size("paths")))
    return candidates.select(
        "host",
        "template",
        "pages",
        get("paths", 0).alias("chosen"),
        alternatives.alias("rival"),
    )


def _find_path_overrides(comparisons: DataFrame) -> DataFrame:
    """Return the ``winner`` path for each ``template`` whose own best path is outvoted.

    Each comparison uses the votes of pages with the same two exact paths, falling back to generalised paths if no
    other page has that pair. If several alternatives win, the one with the largest margin becomes the chosen path,
    and the rest are compared with it in the next iteration.
    """
    pair_exprs = {
        variant: _path_pair_key_and_sign(col("chosen")[variant], col("rival")[variant])
        for variant in _PATH_VARIANTS
    }
    votes = array(
        *(
            struct(lit(variant), *key_and_sign)
            for variant, key_and_sign in pair_exprs.items()
        )
    )
    vote_margins = broadcast_if_small(
        comparisons.select(
            "host", "pages", inline(votes).alias("reading", "pair", "side")
        )
        .groupBy("host", "reading", "pair")
        .agg(
            F.sum(col("side") * col("pages")).alias("margin"),
            F.sum("pages").alias("voters"),
        )
        .filter(col("voters") > 1)
        .drop("voters")
    )
    overrides = []
    while not overrides or not comparisons.isEmpty():
        for variant, (pair_key, sign) in pair_exprs.items():
            keyed = comparisons.withColumns({"reading": lit(variant), "pair": pair_key})
            with_margins = keyed.join(vote_margins, ["host", "reading", "pair"], "left")
            comparisons = with_margins.withColumn(variant, -sign * col("margin")).drop(
                "margin"
            )
        margin = coalesce(*_PATH_VARIANTS)
        comparisons = checkpointed(comparisons.filter(margin > 0))
        best_paths = comparisons.groupBy("template").agg(
            F.max(struct(margin, "rival"))["rival"].alias("chosen")
        )
        overrides.append(best_paths.withColumn("turn", lit(len(overrides))))
        comparisons = (
            comparisons.drop("chosen")
            .join(best_paths, "template")
            .filter(col("rival") != col("chosen"))
        )
    return (
        union_by_name(*overrides)
        .groupBy("template")
        .agg(max_by("chosen.exact", "turn").alias("winner"))
    )


def _path_pair_key_and_sign(
    chosen: Column, alternative: Column
) -> tuple[Column, Column]:
    """Return a symmetric key for two path hashes and a sign: 1 if ``chosen`` is smaller, -1 if larger, 0 if equal."""
    return chosen.bitwiseXOR(alternative), (chosen < alternative).cast("int") - (
        chosen > alternative
    ).cast("int")


def _add_page_keys(pages: DataFrame) -> DataFrame:
    rows = pages.select(
        col("page_id").cast("long"), "url", url_host("url"), sanitize_text("html")
    )
    return rows.toDF("page_id", "url", "host", "html").withColumn(
        "page", _digest(concat_ws("/", "host", "html"))
    )


def _digest(text: Column) -> Column:
    return unhex(sha2(text, 256))
