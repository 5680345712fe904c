-- The sessions of the received messages.
WITH timed AS ({{decode_messages}}) {{gap_sessions}}
