"""Writers: unique-key appends, month partitions, compaction and run reports."""
