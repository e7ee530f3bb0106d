-- Each band with the mean temperature at which it begins.
FROM (VALUES ('Freezing', '-infinity'::DOUBLE), ('Cold', 32), ('Mild', 50), ('Hot', 70)) AS bands (band, from_f)
