SELECT npi, npi IN (SELECT npi FROM deactivations) AS is_deactivated FROM registry WHERE kind IN (1, 2)
