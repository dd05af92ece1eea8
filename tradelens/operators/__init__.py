"""DataFrame building blocks: filters, aggregates, the eight analyses,
ordering, record versions, file checks, statistics, join sizing and
lineage cutting."""
