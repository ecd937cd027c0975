-- Document text with every character above U+007F deleted.
SELECT doc_id, regexp_replace(text, '[^\x00-\x7F]', '', 'g') AS text FROM documents
