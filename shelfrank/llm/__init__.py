"""Text corpus preparation for language-model training: scan, search, filter, deduplicate, repair, mix, pack and shard.

Every document operator takes a DataFrame with ``doc_id`` and ``text`` columns. Unless its docstring says otherwise,

* null text is treated as empty, and long text is never truncated;
* ``doc_id`` may be null or duplicated, and every input row is treated as a separate document;
* empty input produces an empty result with the usual schema;
* other columns are ignored, so their names cannot collide with an operator's internal columns.
"""

from shelfrank.llm.conversation_edits import EditCosts
from shelfrank.llm.conversations import Repair, repair_conversations
from shelfrank.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from shelfrank.llm.fingerprints import (
    chunk_documents,
    compare_documents,
    fingerprint_documents,
    shared_passages,
)
from shelfrank.llm.language import LanguageIdentifier
from shelfrank.llm.lexical_search import Bm25, search_documents
from shelfrank.llm.licenses import scan_licenses
from shelfrank.llm.mixing import Mix, cycled_weights, mix_sources
from shelfrank.llm.packing import pack_documents, pack_mix, packed_sequences
from shelfrank.llm.quality import QualityRules, text_statistics
from shelfrank.llm.secret_scan import scan_secrets
from shelfrank.llm.sharding import ShardDirectory
from shelfrank.llm.simhash import drop_near_duplicates, find_near_duplicates
from shelfrank.llm.token_counts import count_tokens

__all__ = [
    "Bm25",
    "EditCosts",
    "LanguageIdentifier",
    "Mix",
    "QualityRules",
    "Repair",
    "ShardDirectory",
    "chunk_documents",
    "compare_documents",
    "count_tokens",
    "cycled_weights",
    "drop_exact_duplicates",
    "drop_near_duplicates",
    "find_exact_duplicates",
    "find_near_duplicates",
    "fingerprint_documents",
    "mix_sources",
    "pack_documents",
    "pack_mix",
    "packed_sequences",
    "repair_conversations",
    "scan_licenses",
    "scan_secrets",
    "search_documents",
    "shared_passages",
    "text_statistics",
]
