SELECT npi, standard AS zip_code FROM registry LEFT JOIN standard_zips ON written = postal_code
