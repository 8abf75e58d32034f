"""Extract article text from crawled pages using wrappers inferred per host.

Null or empty pages, and pages without an article, produce empty text. Pages whose URL is null or has no
host are treated as one site. Each input row produces one output row, regardless of its id. Other columns
are not read.
"""

import json
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat_ws,
    floor,
    lit,
    lower,
    regexp_extract,
    sha2,
    spark_partition_id,
    struct,
    substring_index,
)

from salesflow.llm import datasets
from salesflow.llm.batches import Columns, map_partitions, map_rows
from salesflow.llm.frames import stage
from salesflow.llm.html_content import Region, RegionTotals, extract_main_text
from salesflow.llm.html_tree import parse_page
from salesflow.llm.html_wrappers import Branch, Node, build_wrapper
from salesflow.operators.skew import MaterializedLookup, salted_join

# Larger wrappers are split into a trunk (the common markup) and branches (the less frequent subtrees).
_MAX_WRAPPER_NODES = 2000
# A task flushes its buffered wrappers once their total node count exceeds this limit.
_MAX_BUFFERED_NODES = 200_000
# Pre-aggregate wrappers in groups of this many adjacent tasks, so no task receives all of a host's at once.
_TASKS_PER_GROUP = 256
_WRAPPER_SCHEMA = "host string, wrapper string"


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """Return one row per ``host``, with the ``wrapper`` inferred from its pages as JSON; see ``Node.from_json``.

    Pages are aligned map-side, so only wrappers are shuffled. If a wrapper is too large for one row,
    the first pass only selects its trunk, and a second pass fully aligns the trunk and every branch.
    Each branch gets its own row, with ``host`` suffixed by a slash and the branch's key path.
    """
    host_pages = pages.select(_url_host(), "html")
    initial_wrappers = stage(
        _align_all(
            host_pages,
            lambda host, html: [(host, build_wrapper(parse_page(html)))],
            _MAX_WRAPPER_NODES,
        )
    )
    complete, partial = (
        initial_wrappers.where(condition).drop("is_partial")
        for condition in ("NOT is_partial", "is_partial")
    )
    if partial.isEmpty():
        return complete
    split_wrappers = stage(
        _align_all(
            MaterializedLookup(partial).join_to(host_pages, ["host"]),
            _split_page_wrapper,
        ).drop("is_partial")
    )
    branches = split_wrappers.where(_is_branch())
    return complete.union(
        _with_branch_totals(split_wrappers.where(~_is_branch()), branches)
    ).union(branches)


def extract_articles(pages: DataFrame, wrappers: DataFrame | None = None) -> DataFrame:
    """Return each page's ``page_id``, ``url``, article ``text`` (one block per line) and ``n_chars``.

    ``wrappers`` may come from an earlier crawl. If a host has no wrapper, one is built from the page itself.
    """
    wrappers = stage(
        infer_wrappers(pages)
        if wrappers is None
        else wrappers.select("host", "wrapper")
    )
    trunks = MaterializedLookup(wrappers.where(~_is_branch()))
    host_pages = pages.select(_url_host(), col("page_id").cast("long"), "url", "html")
    joined = trunks.join_to(
        _with_page_branches(host_pages, trunks, wrappers.where(_is_branch())),
        ["host"],
        "left",
    )

    def extract_page(
        page_id: int | None,
        url: str | None,
        html: str | None,
        wrapper: str | None,
        branches: list[list[str]] | None,
    ) -> Iterator[tuple]:
        page = parse_page(html)
        site_region = (
            _parse_site_region(wrapper) if wrapper else Region(build_wrapper(page))
        )
        text = extract_main_text(
            page,
            (
                site_region.with_branches([_parse_branch(*row) for row in branches])
                if branches
                else site_region
            ),
        )
        yield page_id, url, text, len(text)

    schema = "page_id long, url string, text string, n_chars long"
    return map_rows(
        joined.select("page_id", "url", "html", "wrapper", "branches"),
        extract_page,
        schema,
    )


def _align_all(
    df: DataFrame,
    parse_row: Callable[..., list[tuple[str, Node]]],
    max_nodes: int | None = None,
) -> DataFrame:
    """Map each row to (key, wrapper) pairs with ``parse_row`` and align them into one wrapper per key."""

    def align_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return _align_partition(
            (
                [pair for row in _rows(batch) for pair in parse_row(*row)]
                for batch in batches
            ),
            max_nodes,
        )

    def align_wrappers(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        parsed = (
            [(host, Node.from_json(wrapper)) for host, wrapper in _rows(batch)]
            for batch in batches
        )
        return _align_partition(parsed, max_nodes)

    schema = f"{_WRAPPER_SCHEMA}, is_partial boolean"
    per_task = map_partitions(df, align_pages, schema)
    grouped = per_task.withColumn(
        "group", floor(spark_partition_id() / _TASKS_PER_GROUP)
    )
    per_group = map_partitions(
        _repartition_by_host(grouped, "group"), align_wrappers, schema
    )
    return map_partitions(_repartition_by_host(per_group), align_wrappers, schema)


def _split_page_wrapper(
    host: str, html: str | None, trunk: str
) -> list[tuple[str, Node]]:
    """Split a page's wrapper into (name, node) pairs: the part within ``trunk``, followed by its branches."""
    page_wrapper = build_wrapper(parse_page(html))
    branches = page_wrapper.cut_back(_parse_outline(trunk))
    return [
        (host, page_wrapper),
        *(
            (f"{host}/{json.dumps([*path, branch.key])}", branch)
            for path, branch in branches
        ),
    ]


def _parse_branch(name: str, wrapper: str) -> Branch:
    return json.loads(name.partition("/")[2])[:-1], Node.from_json(wrapper)


def _with_branch_totals(trunks: DataFrame, branches: DataFrame) -> DataFrame:
    """Annotate each trunk node with its branches' totals, so it scores the same as in the full wrapper."""

    def compute_totals(
        host: str, name: str, wrapper: str, trunk: str
    ) -> Iterator[tuple]:
        path, branch = _parse_branch(name, wrapper)
        yield host, path, *map(
            float, _parse_site_region(trunk).region_of(path, branch).totals()
        )

    def attach_totals(
        host: str, wrapper: str, parents: list[dict] | None
    ) -> Iterator[tuple]:
        trunk = Node.from_json(wrapper)
        for parent in parents or ():
            node = trunk
            for key in parent["path"]:
                node = next(child for child in node.children if child.key == key)
            node.branch_totals = parent["totals"]
        yield host, trunk.to_json()

    host_branches = branches.select(_branch_host(), "host", "wrapper").toDF(
        "host", "name", "branch"
    )
    schema = ", ".join(
        [
            "host string, path array<string>",
            *(f"{name} double" for name in RegionTotals._fields),
        ]
    )
    branch_totals = map_rows(
        MaterializedLookup(trunks).join_to(host_branches, ["host"]),
        compute_totals,
        schema,
    )
    path_totals = branch_totals.groupBy("host", "path").agg(
        array(*map(F.sum, RegionTotals._fields)).alias("totals")
    )
    parents = path_totals.groupBy("host").agg(
        collect_list(struct("path", "totals")).alias("parents")
    )
    return map_rows(
        trunks.join(parents, "host", "left"), attach_totals, _WRAPPER_SCHEMA
    )


def _with_page_branches(
    pages: DataFrame, trunks: MaterializedLookup, branches: DataFrame
) -> DataFrame:
    """Add a ``branches`` column with the name and wrapper of each branch the page uses, or null if none."""

    def list_branch_names(
        page_key: str, host: str, html: str | None, trunk: str
    ) -> Iterator[tuple]:
        return (
            (page_key, name) for name, _ in _split_page_wrapper(host, html, trunk)[1:]
        )

    with_null_branches = pages.withColumn(
        "branches", lit(None).cast("array<array<string>>")
    )
    if branches.isEmpty():
        return with_null_branches
    split_hosts = MaterializedLookup(branches.select(_branch_host()).distinct())
    page_key = sha2(concat_ws("/", "host", "html"), 256)
    keyed_pages = split_hosts.join_to(pages, ["host"], "semi").withColumn(
        "page_key", page_key
    )
    with_trunks = trunks.join_to(keyed_pages, ["host"]).select(
        "page_key", "host", "html", "wrapper"
    )
    branch_refs = stage(
        map_rows(
            with_trunks, list_branch_names, "page_key string, host string"
        ).distinct()
    )
    branches_by_page = salted_join(branch_refs, branches, ["host"]).groupBy("page_key")
    branch_lookup = MaterializedLookup(
        branches_by_page.agg(collect_list(array("host", "wrapper")).alias("branches"))
    )
    with_branches = branch_lookup.join_to(keyed_pages, ["page_key"], "left").drop(
        "page_key"
    )
    return with_branches.unionByName(
        split_hosts.join_to(with_null_branches, ["host"], "anti")
    )


def _is_branch() -> Column:
    return col("host").contains("/")


def _branch_host() -> Column:
    return substring_index("host", "/", 1).alias("host")


def _url_host() -> Column:
    return lower(regexp_extract(coalesce("url", lit("")), r"://([^/?#]*)", 1)).alias(
        "host"
    )


def _repartition_by_host(wrappers: DataFrame, *extra_keys: str) -> DataFrame:
    return (
        wrappers.repartition("host", *extra_keys)
        .sortWithinPartitions("host", "wrapper")
        .select("host", "wrapper")
    )


def _rows(batch: pa.RecordBatch) -> Iterator[tuple]:
    return zip(*batch.to_pydict().values())


def _align_partition(
    batches: Iterable[list[tuple[str, Node]]], max_nodes: int | None
) -> Iterator[Columns]:
    """Align a partition's wrappers by host. If the input is sorted by host, each host is emitted once."""
    buffer: dict[str, Node] = {}
    sizes: dict[str, int] = {}

    def flush(hosts: list[str]) -> Columns:
        for host in hosts:
            del sizes[host]
        is_partial = [buffer[host].is_partial for host in hosts]
        return {
            "host": hosts,
            "wrapper": [buffer.pop(host).to_json() for host in hosts],
            "is_partial": is_partial,
        }

    for batch in batches:
        for host, wrapper in batch:
            if buffer.setdefault(host, wrapper) is not wrapper:
                buffer[host].loop = buffer[host].loop or wrapper.loop
                buffer[host].absorb(wrapper)
        for host in {host for host, _ in batch}:
            if max_nodes:
                buffer[host].forget_rare(max_nodes)
            sizes[host] = buffer[host].size()
        if sum(sizes.values()) > _MAX_BUFFERED_NODES:
            yield flush([host for host in buffer if host != batch[-1][0]])
    yield flush(list(buffer))


@lru_cache(maxsize=256)
def _parse_site_region(wrapper: str) -> Region:
    return Region(Node.from_json(wrapper))


@lru_cache(maxsize=256)
def _parse_outline(wrapper: str) -> dict[str, dict]:
    return Node.from_json(wrapper).outline()


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every crawled page."""
    return extract_articles(datasets.read_pages(spark, data_dir))
