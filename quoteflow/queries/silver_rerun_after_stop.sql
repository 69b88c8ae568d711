-- A rerun after a stop and an empty run leave silver as after two runs.
{silver_incremental}
