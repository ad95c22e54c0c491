-- Runs of at least four reports at one position.
SELECT * FROM ($position_runs) WHERE n_reports >= 4
