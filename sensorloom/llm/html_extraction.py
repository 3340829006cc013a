"""Main-text extraction by inferring each site's template (Arasu and Garcia-Molina, SIGMOD 2003).

A token's *occurrence vector* holds its count on each page of its host. Tokens generated by the same template
fragment share a vector and form an *equivalence class*. The classes that are ordered and nested make up the
template, and whatever fills its slots is content.

Each vector is identified by the sum of its entries' hashes. The sum supports partial aggregation, so a host's
pages are never collected in one task, and the HTML is only scanned: once for inference and once for extraction.
"""

import json
from array import array
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from sensorloom.functions.sql import named
from sensorloom.llm.frames import Materialiser, temp_column_name, materialise, workspace
from sensorloom.llm.html_page import Page, PageParser, closing_token
from sensorloom.llm.html_template import Template, nest_classes, assign_slots
from sensorloom.llm.url_filter import url_parts
from sensorloom.operators.skew import Lookup

# Element tokens set `name` and `slot`. Text tokens leave both null and set `element` to their enclosing element.
_TOKEN_TYPE = pa.struct(
    {"token": pa.int64(), "name": pa.string()}
    | dict.fromkeys(["slot", "element", "count", "chars"], pa.int64())
)
_TOKENISED_PAGE_TYPE = pa.struct(
    {"sequence": pa.binary(), "tokens": pa.list_(_TOKEN_TYPE)}
)
_NESTING_SCHEMA = pa.schema(
    {"host": pa.string()}
    | dict.fromkeys(["class", "order", "parent", "pages"], pa.int64())
)
# Tolerate a few malformed pages without invalidating an equivalence class.
_MIN_VALID_SHARE = 0.9
_TEMPLATE_CACHE_SIZE = 1024


def _distinct_tokens(page: Page) -> list[tuple]:
    slots = assign_slots(page)
    rows_by_token = {
        element.token: (element.token, element.name, slots[element].token, None)
        for element in page.elements[1:]
    }
    char_counts = Counter()
    for block in page.blocks:
        rows_by_token[block.token] = (block.token, None, None, block.element.token)
        non_link_chars = len(block.text) - block.link_chars
        char_counts[block.token] += non_link_chars
        char_counts[block.element.token] += non_link_chars
    token_counts = Counter(page.tokens)
    return [
        (*row, token_counts[token], char_counts[token])
        for token, row in rows_by_token.items()
    ]


def _tokenise(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    parser = PageParser()
    for batch in batches:
        pages = map(parser.read, batch.to_pylist())
        yield pa.array(
            [
                (array("q", page.tokens).tobytes(), _distinct_tokens(page))
                for page in pages
            ],
            _TOKENISED_PAGE_TYPE,
        )


def _count_nestings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    @lru_cache(_TEMPLATE_CACHE_SIZE)
    def parse_token_classes(classes_json: str) -> dict[int, int]:
        return {
            token: entry["class"]
            for entry in json.loads(classes_json)
            for token in (entry["token"], closing_token(entry["token"]))
        }

    for batch in batches:
        nesting_counts = Counter(
            (page["host"], *nesting)
            for page in batch.to_pylist()
            for nesting in nest_classes(
                array("q", page["sequence"]), parse_token_classes(page["classes"])
            )
        )
        yield pa.RecordBatch.from_struct_array(
            pa.array(
                [(*key, count) for key, count in nesting_counts.items()],
                pa.struct(_NESTING_SCHEMA),
            )
        )


def _infer_templates(sites: pa.Array) -> pa.Array:
    return pa.array(
        [Template.deduce(tokens.as_py()).to_json() for tokens in sites], pa.string()
    )


def _extract_article_batches(
    batches: Iterator[tuple[pa.Array, pa.Array]],
) -> Iterator[pa.Array]:
    parser = PageParser()
    load_template = lru_cache(_TEMPLATE_CACHE_SIZE)(Template.from_json)
    for pages, templates in batches:
        pairs = zip(pages.to_pylist(), templates.to_pylist())
        yield pa.array(
            [
                load_template(template_json).article(parser.read(html))
                for html, template_json in pairs
            ],
            pa.string(),
        )


def _find_frequent_tokens(
    tokenised_pages: DataFrame,
    min_pages: int,
    min_share: float,
    materialise_temp: Materialiser,
) -> DataFrame:
    """Return each host's frequent tokens with their equivalence ``class``.

    The number of tokens per host is at most ``1 / min_share`` times the mean number of tokens per page.
    """
    occurrences = tokenised_pages.select("host", "page", F.inline("tokens"))
    agg_exprs = named(
        support="count(*)",
        occurrences="sum(count)",
        varies="min(count) < max(count)",
        chars="sum(chars)",
        slot="min(slot)",
        element="min(element)",
        vector="sum(hash(page, count))",
    )
    candidate_tokens = (
        occurrences.groupBy("host", "token", "name")
        .agg(*agg_exprs)
        .where(F.col("support") >= min_pages)
    )
    host_page_counts = materialise_temp(
        tokenised_pages.groupBy("host").agg(*named(host_pages="count(*)"))
    )
    frequent_tokens = (
        materialise_temp(candidate_tokens)
        .join(host_page_counts, "host")
        .where(F.col("support") >= F.col("host_pages") * min_share)
    )
    return materialise_temp(
        frequent_tokens.withColumn("class", F.xxhash64("vector", "support")).drop(
            "vector", "host_pages"
        )
    )


def _build_host_templates(
    tokenised_pages: DataFrame,
    frequent_tokens: DataFrame,
    materialise_temp: Materialiser,
) -> DataFrame:
    """Validate the equivalence classes against every page and build each host's template from the valid ones.

    Text tokens inside an element of another class are not validated, as they would appear to cross that class.
    """
    tokens_with_element = frequent_tokens.withColumn(
        "element", F.coalesce("element", "token")
    )
    tokens_to_validate = tokens_with_element.join(
        frequent_tokens.selectExpr("host", "class", "token AS element"),
        ["host", "class", "element"],
    )
    candidate_classes = tokens_to_validate.groupBy("host").agg(
        *named(classes="to_json(collect_list(struct(token, class)))")
    )
    pages_with_classes = Lookup(materialise_temp(candidate_classes)).join(
        tokenised_pages.select("host", "sequence"), ["host"], "inner"
    )
    nestings = pages_with_classes.mapInArrow(
        _count_nestings, from_arrow_schema(_NESTING_SCHEMA)
    )
    nesting_counts = nestings.groupBy("host", "class", "order", "parent").agg(
        *named(pages="sum(pages)")
    )
    most_common_nestings = nesting_counts.groupBy("host", "class").agg(
        *named(usual="max(struct(pages, parent))")
    )
    parent = F.expr(
        f"if(usual.pages >= {_MIN_VALID_SHARE} * support, usual.parent, NULL)"
    )
    tokens = (
        frequent_tokens.join(most_common_nestings, ["host", "class"], "left")
        .withColumn("parent", parent)
        .drop("usual")
    )
    sorted_tokens = F.sort_array(F.collect_list(F.struct(*tokens.drop("host").columns)))
    return (
        tokens.groupBy("host")
        .agg(sorted_tokens.alias("tokens"))
        .select("host", F.arrow_udf(_infer_templates, "string")("tokens"))
    )


def extract_main_text(
    pages: DataFrame,
    *,
    min_pages: int = 3,
    min_share: float = 0.05,
    url: str = "url",
    html: str = "html",
) -> DataFrame:
    """Add or replace the ``text`` column with the article's text blocks in document order, one per line.

    A token can be part of a template only if it occurs on at least ``min_pages`` pages and at least a
    ``min_share`` fraction of its host's pages. Pages from smaller hosts, and pages whose URL is null or has no
    host, are extracted using only their own markup. Null HTML produces an empty string. Long pages are not
    truncated. Duplicate rows get the same text, even if a host contains only duplicates of one page. If slots
    tie on content, the first is selected. Empty input produces empty output.
    """
    host = url_parts(url)[0]
    markup = F.make_valid_utf8(F.coalesce(F.col(html).cast("string"), F.lit("")))
    tokenise = F.arrow_udf(_tokenise, from_arrow_type(_TOKENISED_PAGE_TYPE))
    pages_with_host = pages.where(host != "").select(
        host, F.xxhash64(F.col(url), markup), tokenise(markup)
    )
    with workspace(pages.sparkSession, "html-extraction") as materialise_temp:
        tokenised_pages = materialise_temp(
            pages_with_host.toDF("host", "page", "read").select(
                "host", "page", "read.*"
            )
        )
        host_column = temp_column_name()
        template_column = temp_column_name()
        frequent_tokens = _find_frequent_tokens(
            tokenised_pages, min_pages, min_share, materialise_temp
        )
        templates = materialise(
            _build_host_templates(
                tokenised_pages, frequent_tokens, materialise_temp
            ).toDF(host_column, template_column)
        )
    pages_with_template = Lookup(templates).join(
        pages.withColumn(host_column, host), [host_column]
    )
    return pages_with_template.withColumn(
        "text", F.arrow_udf(_extract_article_batches, "string")(markup, template_column)
    ).drop(host_column, template_column)
