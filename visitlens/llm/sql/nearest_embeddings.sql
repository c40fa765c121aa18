-- The five highest integer inner products of every fiftieth embedding, from scoring all pairs.
with vectors as (
    select vec_id, list_transform(embedding, lambda x: floor(256 * x::double)) as vector
    from embeddings
    where len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
),
scored as (
    select query.vec_id as query_id, other.vec_id,
           list_inner_product(query.vector, other.vector)::bigint as score
    from vectors as query
    join vectors as other on other.vec_id <> query.vec_id
    where query.vec_id % 50 = 0
)
select query_id,
       (row_number() over (partition by query_id order by score desc, vec_id))::int as rank,
       vec_id, score
from scored
qualify rank <= 5
