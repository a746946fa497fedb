-- Every zone as stored.
SELECT id, name, description FROM zones
