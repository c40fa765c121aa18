-- Each page with its payload, and the page whose record it revisits, if any.
with payloads as (
    select page_id, strlen(coalesce(html, '')) as payload_bytes,
           sha256(coalesce(html, '')) as payload_digest,
           min(page_id) over (partition by coalesce(html, '')) as first_page
    from pages
)
select page_id, payload_bytes, payload_digest,
       if(payload_bytes >= 100 and page_id > first_page, 'revisit', 'response') as record_type,
       if(record_type = 'revisit', first_page, null) as refers_to
from payloads
