"""DuckDB SQL equivalent of the chunk index."""

from runledger.plans.views_sql import VIEWS

CHUNK_INDEX = f"""{VIEWS}
SELECT execution_run_id, seq, storage_key, byte_length, ts AS created_at FROM first_chunks
"""
