-- The sessions of the distinct received events.
WITH timed AS (SELECT DISTINCT * EXCLUDE (receipt_id) FROM ({{decode_messages}})) {{gap_sessions}}
