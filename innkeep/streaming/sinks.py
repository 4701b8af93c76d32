"""An exactly-once micro-batch sink into the append-only table store.

Structured Streaming replays a micro-batch after a restart when its offsets
were not yet committed. The sink tags every commit with the query name and
batch id, and skips a batch whose tag is already committed, so a replay
never appends twice; a batch that died before its commit simply writes
again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from innkeep.sources.store import TableStore


def batch_tag(query_name: str, batch_id: int) -> str:
    return f"stream:{query_name}:{batch_id}"


def committed_tags(store: TableStore) -> set[str]:
    return {r["notes"] for r in store._commits() if r["notes"]}


def idempotent_sink(store: TableStore, query_name: str,
                    outputs: Callable[[DataFrame, int], dict[str, DataFrame]],
                    partition_by: dict[str, list[str]] | None = None) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function appending each output table once per batch.

    ``outputs`` turns one micro-batch (and its batch id) into named tables;
    all of them commit together under the batch's tag.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        tag = batch_tag(query_name, batch_id)
        if tag in committed_tags(store):
            return
        entries = []
        for name, df in outputs(batch, batch_id).items():
            written = store.write_batch(name, df, partition_by=(partition_by or {}).get(name))
            entries.append({"table_name": name, "action": "append", "status": "Success", "notes": tag,
                            **written,
                            "batch_path": written["batch_path"]
                            if written["rows"] or not store.batches(name) else None})
        store.commit(entries)

    return sink
