-- A crash changes nothing: the sessions are those of one run over all published events.
{{sent_sessions}}
