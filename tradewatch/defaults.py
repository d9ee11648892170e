"""Default settings. Every job takes these as parameters."""

# Accepted symbols and trade sides.
SYMBOLS = ("BTC-USD", "ETH-USD", "SOL-USD", "DOGE-USD", "ADA-USD")
SIDES = ("buy", "sell")

# The trade topic, the consumer group that ingests it, and the prefix and size of raw batches.
TOPIC = "stock-data"
CONSUMER_GROUP = "stock-consumer-group"
PUBLISH_RETRIES = 5
RAW_PREFIX = "raw/stock-data"
BATCH_SIZE = 100

# Micro-batch size limits for file sources (bytes) and record-based sources (records).
BYTES_PER_BATCH = 4 * 1024**3
RECORDS_PER_BATCH = 50_000_000

# K-means: number of clusters, iteration limit, and convergence tolerance for center movement.
CLUSTERS = 5
MAX_ITERATIONS = 20
CENTER_TOLERANCE = 1e-4
SEED = 7

# Initializations to compare, and the relative reduction in a cluster's cost that counts as converged.
NUM_STARTS = 4
CONVERGENCE_GAIN = 0.005

# Scores at or above this quantile are anomalies. The error is a relative rank error; 0 means exact.
ANOMALY_QUANTILE = 0.99
QUANTILE_ERROR = 1e-4
