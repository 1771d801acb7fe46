-- uses: stamp_snapshot
SELECT * FROM stamp_snapshot WHERE snapshot_date IS NOT NULL
