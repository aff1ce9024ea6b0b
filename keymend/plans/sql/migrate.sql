-- The given tables fail the precheck, so the job refuses and the live table stays as it was.
SELECT id, uuid, name FROM uuid_mapping
