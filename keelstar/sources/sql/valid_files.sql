-- uses: file_load_verdicts
FROM export_files SEMI JOIN (FROM file_load_verdicts WHERE verdict = 'valid') USING (file_id)
