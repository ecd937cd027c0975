-- Document text with '-' inserted before the second '$' of each pair on a line.
SELECT doc_id, regexp_replace(text, '(\$[^$\n]*)\$', '\1-$', 'g') AS text FROM documents
