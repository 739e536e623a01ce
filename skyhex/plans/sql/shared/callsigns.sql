-- Every callsign without surrounding Unicode white space.
SELECT reported,
       nullif(regexp_replace(reported, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g'), '')
           AS clean
FROM (
    SELECT callsign AS reported FROM aircraft_states
    UNION SELECT callsign FROM flight_hits
    UNION SELECT unnest(states).callsign FROM region_snapshots
)
