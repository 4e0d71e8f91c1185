"""Planning for copy and purge jobs: time ranges, size-bounded slices, pages, key batches and backfill gaps."""
