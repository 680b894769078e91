SELECT * REPLACE (text.$cleaned AS text, lang.$cleaned AS lang, source.$cleaned AS source)
FROM documents
