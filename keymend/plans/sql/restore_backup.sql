SELECT id, uuid, name FROM uuid_mapping
