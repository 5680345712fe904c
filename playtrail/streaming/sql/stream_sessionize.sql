-- With nothing late, the stream gives the sessions of one run over the whole log.
{{sessionize}}
