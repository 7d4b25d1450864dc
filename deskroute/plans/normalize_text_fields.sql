-- Client names in composed form, trimmed, inner spaces collapsed, blank as null.
SELECT client_id, nullif(regexp_replace(trim(nfc_normalize(name)), '\s+', ' ', 'g'), '') AS name
FROM desk_clients
