with recursive edges as (
    select distinct role as parent, unnest(children) as child from roles
), closure(top, member) as (
    select role, role from roles
    union
    select c.top, e.child from closure c join edges e on e.parent = c.member
), held as (
    select distinct user_id, unnest(roles) as granting_role
    from users
    where (user_group is null or trim(user_group) not in ('DISABLED_AD', 'HR TERMINATE'))
      and (valid_from is null or valid_from <= date '2024-12-31')
      and (valid_to is null or valid_to >= date '2024-12-31')
), authorisation as (
    select distinct role, a.auth_id, a.object, a.field, a.low, a.high
    from (select role, unnest(authorisations) as a from roles)
), grants as (
    select h.user_id, h.granting_role, a.*
    from held h join closure c on c.top = h.granting_role join authorisation a on a.role = c.member
)
select user_id, granting_role, role, auth_id, object, field, low, high from grants
