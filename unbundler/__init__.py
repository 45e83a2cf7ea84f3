"""Split bundle sales lines into one sales line per catalog item, on Spark.

A shop sells bundles (an album with a shirt, a pin, a poster) as single sales
lines. This package finds those lines, archives them, and replaces each one by
the items of its bundle, priced from the bundle catalog. Everything is built
from DataFrame operations, so the same code runs on a laptop and on a cluster.

Layout:

- ``schemas``: declared table schemas, column defaults and type conformance.
- ``functions``: column expressions shared by every job (text keys, bundle test).
- ``sources``: reading tables with their declared schemas, and durable writes.
- ``operators``: DataFrame-to-DataFrame building blocks (catalog views, parent
  selection, expansion, pricing, id assignment, reports).
- ``plans``: whole jobs made of operators, with staging and restart.
- ``streaming``: Structured Streaming versions of the jobs.
"""

from unbundler.schemas import (
    ARCHIVE_SCHEMA,
    BUNDLE_DISTRIBUTOR_SCHEMA,
    BUNDLE_ITEM_SCHEMA,
    BUNDLE_SCHEMA,
    REQUEST_SCHEMA,
    SALES_COLUMNS,
    SALES_SCHEMA,
)

__all__ = [
    "ARCHIVE_SCHEMA",
    "BUNDLE_DISTRIBUTOR_SCHEMA",
    "BUNDLE_ITEM_SCHEMA",
    "BUNDLE_SCHEMA",
    "REQUEST_SCHEMA",
    "SALES_COLUMNS",
    "SALES_SCHEMA",
]
