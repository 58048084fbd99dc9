SELECT * FROM spike_recoveries JOIN instrument_runs USING (run_id) WHERE instrument_id IS NOT NULL
