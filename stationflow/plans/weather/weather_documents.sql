-- The files of the weather archive, each with its document, which is null unless the file is valid JSON.
SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS doc FROM archive_files WHERE file_path LIKE 'weather/%'
