SELECT * EXCLUDE (measured_at, loaded_at)
FROM export_cells
