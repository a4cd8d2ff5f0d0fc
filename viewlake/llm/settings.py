"""Production settings for corpus preparation."""

from viewlake.llm.tokenization import BYTE_BPE, WORD_BPE

# Target fraction of training tokens per language.
LANGUAGE_WEIGHTS = {"en": 0.45, "de": 0.2, "fr": 0.2, "es": 0.15}
# Maximum number of high-quality documents used to train the language classifier.
LANGUAGE_EXAMPLES = 10_000

SHINGLE_WORDS = 4
MAX_BIT_DISTANCE = 4

# One of this many folds of labelled documents is held out when training the toxicity classifier.
NUM_FOLDS = 5

# Conversations need a lossless tokenizer, or the text in their loss masks could not be recovered.
CHAT_TOKENIZER = BYTE_BPE
COUNTING_TOKENIZER = BYTE_BPE
PACKING_TOKENIZER = WORD_BPE
SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT_ID = 0
NUM_SHARDS = 8

VECTOR_SCALE = 256
NUM_NEIGHBOURS = 5
# Vectors whose id is a multiple of this are used as queries in the nearest-neighbour report.
QUERY_STRIDE = 50
