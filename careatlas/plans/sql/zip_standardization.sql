SELECT npi, postal_code, zip_code AS zip_first_five, standard AS zip_standard,
    standard IS DISTINCT FROM zip_code AS changed
FROM registry LEFT JOIN standard_zips ON written = postal_code
