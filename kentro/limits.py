"""Size limits used throughout the library.

No limit drops data or changes a result. Each one selects between a plan optimised for small inputs
and a plan that scales to large ones. A job with no scalable plan for its model raises
``ModelTooLargeError``.
"""

# Maximum number of centroids held in memory and sent to every task.
MODEL_CENTROIDS = 100_000

# Maximum number of values in a model of real-valued centres, which is also sent to every task.
MODEL_VALUES = 4_000_000

# Maximum number of centroids inlined into one Spark expression. Each generates about 200 bytes of
# code, and the JVM does not JIT-compile methods over 8,000 bytes. This leaves room for two lists.
INLINE_CENTROIDS = 16

# Maximum number of centroids that a block of points is searched against in a join.
JOIN_CENTROIDS = 32_768

# Maximum measured size of a table to broadcast.
BROADCAST_BYTES = 32 << 20

# Maximum number of rows per key that a single task sorts or joins.
TASK_ROWS = 1_000_000

# Maximum number of keys salted in one join. The remaining keys have too few rows to cause skew.
SALTED_KEYS = 10_000

# Maximum number of iterations that rescan the points uncached. Caching costs about four scans.
UNCACHED_STEPS = 3

# Maximum number of values in one cached block of points or vectors.
BLOCK_VALUES = 1 << 20

# Maximum number of partial sums collected unmerged. Above this, Spark aggregates them first.
FETCHED_VALUES = 200_000

# Maximum number of points in a group that is fitted within a single task.
GROUP_FIT_POINTS = 200_000

# Maximum number of rows on each side of a tile, in which one task compares two blocks of locations.
TILE_ROWS = 8192

# Maximum number of distinct locations for tiled gap computation. Larger clusterings use joins.
TILED_GAP_ROWS = 250_000

# Sites of a large cluster evaluated per medoid search pass. Each pass prunes most candidates. A
# cluster that still has candidates after the last pass is evaluated exhaustively.
MEDOID_PROBES = 256
MEDOID_PASSES = 12

# Maximum size of text input read as whole files. Larger input is read in splits.
WHOLE_FILE_BYTES = 4 << 20

# Maximum number of cluster members that one task sorts and formats as text.
LINE_MEMBERS = 250_000

# Maximum combined length of two centroid lists that are compared pairwise within a single row.
COMPARED_CENTROIDS = 1024

# Average number of points per cluster collected per pass when selecting each cluster's n-th point.
SELECTION_KEYS = 4096
