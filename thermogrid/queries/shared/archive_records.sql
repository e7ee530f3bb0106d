-- uses: archive_objects
SELECT * EXCLUDE (among_objects) FROM archive_objects WHERE among_objects
