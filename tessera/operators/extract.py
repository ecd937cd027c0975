"""``extract_records``: turn a table of stored HTML pages into a table of records.

One Spark pass over the pages: each Python task parses its own pages (Arrow batches in,
Arrow batches out through ``mapInArrow``) and emits one row per matching element, or one
row per page.  Page columns named in ``keep`` pass through unchanged, so later joins
and aggregations run in Spark without joining back to the pages.

Column pruning does not pass through ``mapInArrow``; callers should select only the
columns they need before calling it (``extract_records`` does that itself).
"""

from __future__ import annotations

import sys
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from . import html_dom


#: Pages whose records are given out together.
PAGES_AT_ONCE = 100


@dataclass(frozen=True)
class FieldSpec:
    """One output column.

    ``path`` is a list of selectors walked from the record (``scope='record'``) or from
    the page root (``scope='page'``).  ``attr=None`` takes the rendered text,
    ``attr='href'`` the link resolved against the page URL, ``attr='tagName'`` the
    element's tag, any other name the raw attribute value.  A missing element or
    attribute gives NULL.
    """

    name: str
    path: tuple[str, ...]
    scope: str = "record"
    attr: str | None = None


@dataclass(frozen=True)
class RecordSpec:
    """Where the records are: every ``record`` match inside the first ``container`` match.

    With ``record=None`` each page is one record (and pages always give a row).
    """

    fields: tuple[FieldSpec, ...]
    container: tuple[str, ...] = ()
    record: str | None = None
    position_column: str = "record_pos"


def _field_value(spec: FieldSpec, record, page_root, base_url):
    start = record if spec.scope == "record" else page_root
    el = html_dom.find_path(start, spec.path) if spec.path else start
    if el is None:
        return None
    if spec.attr is None:
        return html_dom.rendered_text(el)
    if spec.attr == "tagName":
        return el.tag
    value = el.attrs.get(spec.attr)
    if value is None:
        return None
    if spec.attr == "href":
        return html_dom.resolve_url(base_url, value)
    return value


def _records_of(spec: RecordSpec, root):
    if spec.record is None:
        container = html_dom.find_path(root, spec.container) if spec.container else root
        return [container if container is not None else None]
    container = html_dom.find_path(root, spec.container) if spec.container else root
    if container is None:
        return []
    return html_dom.find_all(container, spec.record)


def _extract_batches(batches, spec: RecordSpec, keep: list[str], html_col: str, url_col: str | None):
    """Records of all pages, given out every few pages.  A task's memory therefore depends on
    the size of one Arrow batch, not on how many records its pages hold."""
    for batch in batches:
        for start in range(0, batch.num_rows, PAGES_AT_ONCE):
            yield _extract_block(batch.slice(start, PAGES_AT_ONCE), spec, keep, html_col, url_col)
        del batch  # before the next one is read


def _extract_block(block, spec: RecordSpec, keep: list[str], html_col: str, url_col: str | None):
    import pyarrow as pa

    take: list[int] = []
    positions: list[int] = []
    values: dict[str, list] = {f.name: [] for f in spec.fields}
    for i, html in enumerate(block.column(html_col)):
        url = block.column(url_col)[i].as_py() if url_col else None
        root = html_dom.parse(html.as_py())
        for pos, record in enumerate(_records_of(spec, root)):
            take.append(i)
            positions.append(pos)
            for f in spec.fields:
                if spec.record is None and record is None and f.scope == "record":
                    values[f.name].append(None)
                else:
                    values[f.name].append(_field_value(f, record, root, url))
    idx = pa.array(take, type=pa.int64())
    arrays = [block.column(k).take(idx) for k in keep]
    names = list(keep)
    if spec.record is not None:
        arrays.append(pa.array(positions, type=pa.int32()))
        names.append(spec.position_column)
    for f in spec.fields:
        arrays.append(pa.array(values[f.name], type=pa.string()))
        names.append(f.name)
    return pa.RecordBatch.from_arrays(arrays, names=names)


def _ship_by_value() -> None:
    """Let Python workers run this code without the package installed on them."""
    from pyspark import cloudpickle

    for mod in (html_dom, sys.modules[__name__]):
        try:
            cloudpickle.register_pickle_by_value(mod)
        except ValueError:
            pass


def _spread(pages: DataFrame) -> DataFrame:
    """Parsing is CPU-bound Python, so pages should reach every core.  A large input
    already arrives in many splits and is left alone; an input with fewer splits than
    the cluster's parallelism (a few big files) is spread round-robin first."""
    if pages.isStreaming:
        return pages
    try:
        parallelism = pages.sparkSession.sparkContext.defaultParallelism
        splits = pages.rdd.getNumPartitions()
    except Exception:
        return pages
    return pages.repartition(parallelism) if splits < parallelism else pages


def extract_records(
    pages: DataFrame,
    spec: RecordSpec,
    keep: list[str] | tuple[str, ...] = ("page_id",),
    html_col: str = "html",
    url_col: str | None = "url",
) -> DataFrame:
    """One row per record of every page, with ``keep`` columns, the record position
    (when records repeat) and one string column per field."""
    keep = list(keep)
    needed = list(dict.fromkeys(keep + [html_col] + ([url_col] if url_col else [])))
    src = _spread(pages.select(*needed))
    out_fields = [src.schema[k] for k in keep]
    if spec.record is not None:
        out_fields.append(T.StructField(spec.position_column, T.IntegerType(), False))
    out_fields += [T.StructField(f.name, T.StringType(), True) for f in spec.fields]
    schema = T.StructType(out_fields)
    _ship_by_value()

    def run(batches):
        return _extract_batches(batches, spec, keep, html_col, url_col)

    return src.mapInArrow(run, schema)
