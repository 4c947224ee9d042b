"""DuckDB SQL for XML cleanup, the only credit query that needs no XML parser. Reads the ``credit_report_files`` view."""

_PAYLOAD = "'(?s)<OriginalData>.*?</OriginalData>'"

CLEAN_FILES = f"""
SELECT upload_id, replace(string_split(object_key, '/')[-1], '.xml', '') AS doc_name,
       coalesce(len(regexp_extract_all(xml_text, {_PAYLOAD})), 0)::INT AS blocks_removed,
       '<root>' || regexp_replace(xml_text, {_PAYLOAD}, '', 'g') || '</root>' AS clean_xml
FROM credit_report_files
"""
