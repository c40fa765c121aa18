-- Each document's size with its source's size and target, when the sources weigh 1, 2, 3 in turn.
-- The words per unit of weight are the most that filling any number of sources first would give.
with sized as (
    select doc_id, source,
           len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')) as size
    from documents
),
sources as (
    select source, sum(size)::bigint as source_size,
           (row_number() over (order by source nulls last) - 1) % 3 + 1 as weight
    from sized
    group by source
),
levels as (
    select (sum(source_size) over () - 3 * coalesce(sum(source_size) over filled, 0))
           / (sum(weight) over () - coalesce(sum(weight) over filled, 0)) as per_weight
    from sources
    window filled as (
        order by source_size / weight, source rows between unbounded preceding and 1 preceding
    )
)
select doc_id, size, source_size,
       least(3 * source_size, weight * (select max(per_weight) from levels))::double as target
from sized
join sources on sized.source is not distinct from sources.source
