"""Input table definitions and tokenizer file paths for the corpus."""

import os

from fleettally.sources.tables import InputTable

DOCUMENTS = InputTable(
    "documents",
    "doc_id bigint, text string, lang string, source string, n_chars bigint",
)
EMBEDDINGS = InputTable("embeddings", "vec_id bigint, embedding array<float>")
PAGES = InputTable("pages", "page_id bigint, url string")
LABELS = InputTable("labels", "doc_id bigint, quality int, toxic int")
BENCHMARK = InputTable("benchmark", "item_id bigint, text string")
CONVERSATIONS = InputTable(
    "conversations", "conv_id bigint, turn bigint, role string, text string"
)

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_PAIR_RANKS = "byte_bpe_50k.tiktoken"


def tokenizer_file(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to $TOKENIZER_DIR."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(directory, name)
