-- uses: collapse_codeshares
WITH RECURSIVE members AS (SELECT unnest(flight_codes) AS code, flight_codes FROM collapse_codeshares),
links AS (
    SELECT code, partner FROM (SELECT code, unnest(flight_codes) AS partner FROM members)
    GROUP BY ALL HAVING count(*) >= 3
),
reached AS (
    SELECT code AS flight_iata, code FROM members
    UNION
    SELECT flight_iata, partner FROM reached JOIN links USING (code)
)
SELECT flight_iata, min(code) AS family, count(*) AS family_size FROM reached GROUP BY ALL
