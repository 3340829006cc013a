"""Search index sinks that write documents in bulk format to a server or a file-based substitute."""

import json
import random
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from http import HTTPStatus
from typing import ClassVar

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from sensorloom import storage
from sensorloom.functions.sql import literal, named
from sensorloom.sources.batch_output import BatchOutput

INDEX_NAME = "iot"

# A bulk entry is an action line followed by a document line. JSON parsers ignore the document's
# trailing space, but it makes files splittable at entry boundaries for parallel reads.
_ENTRY_TERMINATOR = " \n"


def build_bulk_entries(documents: DataFrame, index_name: str) -> DataFrame:
    """Format each ``doc_id`` and ``doc`` as a two-line bulk request ``entry``."""
    action = f"to_json(struct(struct({literal(index_name)} AS _index, doc_id AS _id) AS index))"
    return documents.select(*named(entry=rf"concat({action}, '\n', doc)"))


@dataclass(frozen=True)
class BulkFileIndex:
    """A file-based index under ``root`` whose files can be posted directly to a bulk endpoint."""

    root: str
    name: str = INDEX_NAME
    replaces_by_id: ClassVar[bool] = False

    def write(self, documents: DataFrame, batch_id: int) -> None:
        """Write one batch of documents, overwriting any previous attempt with the same ``batch_id``."""
        entries = build_bulk_entries(documents, self.name).selectExpr(
            "entry", f"{batch_id} AS batch"
        )
        storage.replace_partitions(
            entries,
            f"{self.root}/{self.name}",
            ["batch"],
            "text",
            lineSep=_ENTRY_TERMINATOR,
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the ``doc_id`` and ``doc`` of every stored entry."""
        entries = storage.read_lines(
            spark, f"{self.root}/{self.name}", "entry string", _ENTRY_TERMINATOR
        )
        return entries.select(
            *named(
                doc_id=r"get_json_object(substring_index(entry, '\n', 1), '$.index._id')",
                doc=r"substring_index(entry, '\n', -1)",
            )
        )


def post_bulk(url: str, body: bytes) -> dict:
    """Send one bulk request and return the parsed response."""
    request = urllib.request.Request(
        url, body, {"Content-Type": "application/x-ndjson"}
    )
    with urllib.request.urlopen(request, timeout=120) as response:
        return json.load(response)


@dataclass(frozen=True)
class HttpIndex:
    """An Elasticsearch-compatible index written to from the executors. Override ``post`` to add authentication.

    Documents that violate the mapping are dead-lettered under ``refused_root``, so they cannot stall a stream.
    Throttled documents are retried up to ``retries`` times, with exponential backoff from ``first_pause``.
    """

    url: str
    refused_root: str
    name: str = INDEX_NAME
    documents_per_request: int = 1000
    post: Callable[[str, bytes], dict] = post_bulk
    retries: int = 8
    first_pause: float = 0.25
    replaces_by_id: ClassVar[bool] = True

    def write(self, documents: DataFrame, batch_id: int) -> None:
        """Index one batch. Documents have explicit IDs, so task and batch retries create no duplicates."""
        dead_letters = BatchOutput(
            documents.sparkSession, self.refused_root, "entry string, error string"
        )
        dead_letters.append(
            build_bulk_entries(documents, self.name).mapInArrow(
                self._send_all, dead_letters.schema
            ),
            batch_id,
        )

    def _send_all(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, batch.num_rows, self.documents_per_request):
                if rejected := list(
                    self._send(
                        batch["entry"]
                        .slice(offset, self.documents_per_request)
                        .to_pylist()
                    )
                ):
                    yield pa.RecordBatch.from_pylist(rejected)

    def _send(self, entries: list[str]) -> Iterator[dict]:
        """Post entries and yield those rejected as invalid. Other errors or exhausted retries fail the task."""
        for attempt in range(self.retries + 1):
            throttled = []
            for entry, result in zip(entries, self._outcomes(entries), strict=True):
                if (
                    result["status"] == HTTPStatus.TOO_MANY_REQUESTS
                    and attempt < self.retries
                ):
                    throttled.append(entry)
                elif result["status"] == HTTPStatus.BAD_REQUEST:
                    yield {"entry": entry, "error": json.dumps(result["error"])}
                elif "error" in result:
                    raise RuntimeError(f"the index could not take a document: {result}")
            if not (entries := throttled):
                return
            time.sleep(self.first_pause * 2**attempt * random.uniform(0.5, 1.5))

    def _outcomes(self, entries: list[str]) -> list[dict]:
        try:
            response = self.post(
                f"{self.url.rstrip('/')}/_bulk",
                "".join(entry + "\n" for entry in entries).encode(),
            )
        except urllib.error.HTTPError as error:
            if error.code != HTTPStatus.TOO_MANY_REQUESTS:
                raise
            return [{"status": error.code, "error": error.reason}] * len(entries)
        return [item["index"] for item in response["items"]]


SearchIndex = BulkFileIndex | HttpIndex


def open_index(address: str, dead_letter_root: str) -> SearchIndex:
    """Return an ``HttpIndex`` for an ``http://`` or ``https://`` address, otherwise a ``BulkFileIndex``."""
    return (
        HttpIndex(address, dead_letter_root)
        if address.startswith(("http://", "https://"))
        else BulkFileIndex(address)
    )


def write_index(documents: DataFrame, index: SearchIndex, batch_id: int = 0) -> None:
    """Write rows with a non-null ``doc`` to the index. Rewriting a batch is idempotent."""
    index.write(documents.filter("doc IS NOT NULL"), batch_id)
